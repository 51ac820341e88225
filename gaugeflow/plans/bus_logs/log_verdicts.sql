-- uses: feature_points scored_seconds first_serials
WITH logs AS (
    SELECT DISTINCT 'frames' AS origin, log_id FROM can_frames
    UNION ALL
    SELECT 'uploads', upload_id FROM can_uploads
), spans AS (
    SELECT origin, log_id, max(t) - min(t) AS span FROM feature_points GROUP BY ALL
), means AS (
    SELECT origin, log_id, count(*) AS n_seconds, 100 * avg(probability) AS fault_pct
    FROM scored_seconds
    GROUP BY ALL
)
SELECT origin, log_id,
    CASE WHEN span > 86400000 THEN 'too_long' WHEN n_seconds IS NULL THEN 'too_short' ELSE 'ok' END
        AS status,
    serial, n_seconds, fault_pct,
    CASE WHEN fault_pct > 80 THEN 'ISO Fault' WHEN fault_pct <= 80 THEN 'Random' END AS verdict
FROM logs
LEFT JOIN spans USING (origin, log_id)
LEFT JOIN means USING (origin, log_id)
LEFT JOIN first_serials USING (origin, log_id)
