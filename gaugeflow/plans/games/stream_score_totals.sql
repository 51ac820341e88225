-- uses: user_scores team_scores
SELECT 'user' AS field_name, user_name AS field_value, total_score FROM user_scores
UNION ALL
SELECT 'team', team_name, total_score FROM team_scores
