-- uses: ascii_words
SELECT time_bucket(INTERVAL 10 SECONDS, event_time) AS window_start, word, count(*) AS n
FROM ascii_words
WHERE event_time IS NOT NULL
GROUP BY ALL
