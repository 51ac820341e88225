-- uses: decode_can_signals
SELECT log_id, signal_name, count(*) OVER (PARTITION BY log_id, signal_name) AS n_readings,
    ts, signal_value, choice_label
FROM decode_can_signals
WHERE signal_value IS NOT NULL OR choice_label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY log_id, signal_name ORDER BY ts DESC, row_no) = 1
