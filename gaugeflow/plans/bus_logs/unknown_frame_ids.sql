-- uses: parse_can_frames
SELECT frame_id, count(*) AS n_frames, count(DISTINCT log_id) AS n_logs,
    min(ts) AS first_seen, max(ts) AS last_seen
FROM parse_can_frames
WHERE status = 'ok' AND frame_id NOT IN (SELECT frame_id FROM can_signals)
GROUP BY ALL
