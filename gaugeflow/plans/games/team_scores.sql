-- uses: game_events
SELECT team_name, TRY_CAST(sum(score) AS BIGINT) AS total_score
FROM game_events
WHERE is_valid
GROUP BY ALL
