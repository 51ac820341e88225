-- uses: record_windows
WITH records AS (
    SELECT id, message_id, (epoch_us(publish_time) - ts::BIGINT * 1000000) / 1e6 AS delay,
        count(*) FILTER (publish_time >= window_end + INTERVAL 20 SECONDS) AS missed
    FROM record_windows
    GROUP BY ALL
)
SELECT id,
    count(*) FILTER (delay < 1) AS n_on_time,
    count(*) FILTER (delay >= 1 AND delay < 21) AS n_late_kept,
    count(*) FILTER (delay >= 21 AND delay < 30) AS n_partly_lost,
    count(*) FILTER (delay >= 30) AS n_lost,
    sum(missed)::BIGINT AS windows_missed
FROM records
GROUP BY id
