-- uses: score_sensor_messages wide_records
SELECT id, make_timestamp((ts - k) * 1000000) AS window_start,
    count(*) AS n_records,
    count(*) FILTER (prediction > 0) AS n_faulty,
    avg(prediction) AS mean_prediction
FROM (
    SELECT s.*, publish_time, unnest(range(10)) AS k
    FROM score_sensor_messages s JOIN wide_records USING (message_id)
)
WHERE publish_time < make_timestamp((ts - k + 30) * 1000000)
GROUP BY 1, 2
