-- The known values of each log's features, once repeated frames are dropped; t is in milliseconds.
-- uses: frame_signals distinct_frames
WITH remaining AS (
    SELECT origin, log_id, signal_name, signal_value, choice_label,
        epoch_ms(date_trunc('millisecond', ts)) AS t
    FROM frame_signals SEMI JOIN distinct_frames USING (origin, log_id, row_no)
    WHERE signal_value IS NOT NULL OR choice_label IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY origin, log_id, signal_name, t)
)
SELECT origin, log_id, t,
    regexp_replace(lower(concat_ws('_', signal_name, label)), '[^a-z0-9]', '_', 'g') AS feature,
    coalesce(signal_value, (choice_label = label)::DOUBLE) AS v
FROM remaining
JOIN (SELECT DISTINCT origin, log_id, signal_name, choice_label AS label FROM remaining)
    USING (origin, log_id, signal_name)
