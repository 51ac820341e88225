-- uses: parse_can_frames
SELECT log_id,
    CASE WHEN status <> 'ok' THEN 'malformed'
         WHEN is_kept IS NULL THEN 'unknown'
         WHEN NOT is_kept THEN 'not_kept'
         WHEN length(payload_hex) // 2 < frame_bytes THEN 'short'
         WHEN frame_id = 807 THEN 'serial'
         ELSE 'decoded' END AS outcome,
    count(*) AS n_rows
FROM parse_can_frames
LEFT JOIN (SELECT DISTINCT frame_id, frame_bytes, is_kept FROM can_signals) USING (frame_id)
GROUP BY ALL
