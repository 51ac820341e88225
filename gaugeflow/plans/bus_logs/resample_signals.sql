-- uses: first_readings
WITH known AS (
    SELECT log_id, signal_name, ts, {t: epoch_ms(ts), v: signal_value} AS point
    FROM first_readings
    WHERE signal_value IS NOT NULL
), grid AS (
    SELECT log_id, lo,
        unnest(generate_series(date_trunc('second', lo), hi, INTERVAL 1 SECOND)) AS ts
    FROM (SELECT log_id, min(ts) AS lo, max(ts) AS hi FROM first_readings GROUP BY ALL)
    WHERE hi <= lo + INTERVAL 24 HOURS
), wanted AS (
    FROM grid JOIN (SELECT DISTINCT log_id, signal_name FROM known) USING (log_id)
), neighbours AS (
    SELECT *, epoch_ms(ts) AS t,
        lag(point IGNORE NULLS) OVER series AS a, lead(point IGNORE NULLS) OVER series AS b
    FROM (FROM known UNION ALL BY NAME FROM wanted)
    WINDOW series AS (PARTITION BY log_id, signal_name ORDER BY ts, point IS NULL)
)
SELECT log_id, ts, signal_name,
    if(ts < lo, NULL, coalesce(a.v + (b.v - a.v) * (t - a.t) / (b.t - a.t), a.v, b.v))
        AS signal_value
FROM neighbours
WHERE point IS NULL
