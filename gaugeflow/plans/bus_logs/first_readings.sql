-- Per log, millisecond and signal, the first reading that is not missing.
-- uses: decode_can_signals
SELECT log_id, date_trunc('millisecond', d.ts) AS ts, signal_name, signal_value, choice_label
FROM decode_can_signals d
WHERE signal_value IS NOT NULL OR choice_label IS NOT NULL
QUALIFY row_no = min(row_no)
    OVER (PARTITION BY log_id, date_trunc('millisecond', d.ts), signal_name)
