-- uses: record_windows
SELECT id, window_start, window_end,
    list(sensor1 ORDER BY ts, message_id) AS sensor1,
    list(sensor2 ORDER BY ts, message_id) AS sensor2
FROM record_windows
GROUP BY ALL
