-- uses: sensor_records
SELECT message_id, deliveries, if(id IS NULL, 'rejected', 'ok') AS status, id,
    make_timestamp(ts::BIGINT * 1000000) AS event_time, sensor1, sensor2
FROM (SELECT message_id, count(*) AS deliveries FROM sensor_messages GROUP BY ALL)
LEFT JOIN sensor_records USING (message_id)
