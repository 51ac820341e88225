-- uses: game_events
SELECT event_date, user_name,
    TRY_CAST(sum(if(received_at::DATE > event_date, 0, score)) AS BIGINT) AS total_score,
    TRY_CAST(sum(if(received_at::DATE > event_date, score, 0)) AS BIGINT) AS late_score
FROM (SELECT *, try(make_timestamp(event_ms * 1000)::DATE) AS event_date FROM game_events)
WHERE is_valid AND year(event_date) BETWEEN 1970 AND 9999
GROUP BY ALL
