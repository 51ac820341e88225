-- The model input and fault probability of each second of each log.
-- uses: feature_points
WITH wanted AS (
    SELECT origin, log_id, feature, t
    FROM (
        SELECT origin, log_id,
            unnest(generate_series(1000 * floor(lo / 1000 + 1)::BIGINT, hi, 1000)) AS t
        FROM (SELECT origin, log_id, min(t) AS lo, max(t) AS hi FROM feature_points GROUP BY ALL)
        WHERE hi - lo <= 86400000
    ), fault_model
    WHERE in_model
), neighbours AS (
    SELECT *,
        lag(if(v IS NULL, NULL, {t: t, v: v}) IGNORE NULLS) OVER series AS a,
        lead(if(v IS NULL, NULL, {t: t, v: v}) IGNORE NULLS) OVER series AS b
    FROM (FROM feature_points UNION ALL BY NAME FROM wanted)
    WINDOW series AS (PARTITION BY origin, log_id, feature ORDER BY t, v NULLS LAST)
), elements AS (
    SELECT *, coalesce(a.v + (b.v - a.v) * (t - a.t) / (b.t - a.t), a.v, b.v, 0) AS x,
        if(in_scaler, (x - center) / spread, 0) AS element
    FROM neighbours JOIN fault_model USING (feature)
    WHERE v IS NULL
)
SELECT origin, log_id, make_timestamp(t * 1000) AS ts,
    list(element ORDER BY feature_no) AS features,
    1 / (1 + exp(1 - sum(weight * element))) AS probability
FROM elements
GROUP BY 1, 2, 3
