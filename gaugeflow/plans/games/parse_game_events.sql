-- uses: game_events
SELECT line_id, user_name, team_name, score, event_ms / 1000 AS event_seconds
FROM game_events
WHERE is_valid
