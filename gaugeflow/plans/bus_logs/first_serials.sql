-- uses: frame_signals
SELECT origin, log_id, arg_min(signal_value, row_no)::BIGINT AS serial, min(row_no) AS serial_row_no
FROM frame_signals
WHERE frame_id = 807 AND signal_name = 'OverallChargerSerial'
GROUP BY ALL
