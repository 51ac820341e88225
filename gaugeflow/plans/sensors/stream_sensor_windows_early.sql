-- uses: record_windows
SELECT id, window_start, window_end,
    list(sensor1 ORDER BY ts, message_id) AS sensor1,
    list(sensor2 ORDER BY ts, message_id) AS sensor2,
    list(publish_time >= window_end ORDER BY ts, message_id) AS is_late
FROM record_windows
WHERE publish_time < window_end + INTERVAL 20 SECONDS
GROUP BY ALL
