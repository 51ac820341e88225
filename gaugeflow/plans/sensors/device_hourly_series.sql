-- uses: sensor_records
SELECT id, date_trunc('hour', make_timestamp(r.ts::BIGINT * 1000000)) AS hour_start,
    list(r.ts ORDER BY r.ts, message_id) AS ts,
    list(sensor1 ORDER BY r.ts, message_id) AS sensor1,
    list(sensor2 ORDER BY r.ts, message_id) AS sensor2
FROM sensor_records r
GROUP BY 1, 2
