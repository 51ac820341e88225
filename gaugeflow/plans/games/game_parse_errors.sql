-- uses: game_events
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_valid) AS n_errors,
    arg_min(line_text, line_id) FILTER (NOT is_valid) AS first_error_line
FROM game_events
GROUP BY ALL
