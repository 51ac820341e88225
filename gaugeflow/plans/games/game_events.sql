-- Every line with its fields; score and event_ms are both set only for a valid event.
WITH fields AS (
    SELECT *, [
        replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS f
    FROM game_lines
)
SELECT line_id, file_name, received_at, line_text, f[1] AS user_name, f[2] AS team_name,
    if(regexp_full_match(f[3], ' *[+-]?[0-9]+ *'), TRY_CAST(f[3] AS BIGINT), NULL) AS score,
    if(regexp_full_match(f[4], ' *[+-]?[0-9]+ *'), TRY_CAST(f[4] AS BIGINT), NULL) AS event_ms,
    score IS NOT NULL AND event_ms IS NOT NULL AS is_valid
FROM fields
