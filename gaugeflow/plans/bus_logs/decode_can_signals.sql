-- uses: frame_signals
SELECT log_id, row_no, signal_name, ts, signal_value, choice_label
FROM frame_signals
WHERE origin = 'frames' AND frame_id <> 807
