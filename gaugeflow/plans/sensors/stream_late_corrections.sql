-- uses: record_windows
SELECT message_id, window_start, id, sensor1, sensor2,
    row_number() OVER (PARTITION BY id, window_start ORDER BY publish_time, message_id) AS n_records
FROM record_windows
QUALIFY publish_time >= window_end AND publish_time < window_end + INTERVAL 20 SECONDS
