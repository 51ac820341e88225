-- The first of each log's frames with the same id and decoded values.
-- uses: frame_signals
WITH frames AS (
    SELECT origin, log_id, row_no, frame_id, ts,
        list((signal_name, signal_value + 0, choice_label) ORDER BY signal_name) AS content
    FROM frame_signals
    WHERE frame_id <> 807
    GROUP BY ALL
)
SELECT origin, log_id, min(row_no) AS row_no, frame_id, arg_min(ts, row_no) AS ts,
    count(*) AS n_frames
FROM frames
GROUP BY origin, log_id, frame_id, content
