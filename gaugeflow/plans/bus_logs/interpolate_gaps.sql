-- uses: first_readings
WITH known AS (
    SELECT log_id, signal_name, ts, {t: epoch_ms(ts), v: signal_value} AS point
    FROM first_readings
    WHERE signal_value IS NOT NULL
), neighbours AS (
    SELECT *, epoch_ms(ts) AS t,
        lag(point IGNORE NULLS) OVER series AS a, lead(point IGNORE NULLS) OVER series AS b
    FROM (SELECT DISTINCT log_id, ts FROM first_readings)
    JOIN (SELECT DISTINCT log_id, signal_name FROM known) USING (log_id)
    LEFT JOIN known USING (log_id, signal_name, ts)
    WINDOW series AS (PARTITION BY log_id, signal_name ORDER BY ts)
)
SELECT log_id, ts, signal_name,
    coalesce(point.v, a.v + (b.v - a.v) * (t - a.t) / (b.t - a.t), a.v, b.v) AS signal_value,
    point IS NULL AS is_filled
FROM neighbours
