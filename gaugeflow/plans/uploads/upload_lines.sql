-- The fields of each line of each upload. The header is row -1.
WITH lines AS (
    SELECT upload_id, unnest(lines) AS line, unnest(range(-1, len(lines) - 1)) AS row_no
    FROM (
        SELECT upload_id, [
            line
            FOR line IN regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n')
            IF trim(line, ' ') <> ''
        ] AS lines
        FROM can_uploads
    )
)
SELECT upload_id, row_no, [
    replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
        || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
    FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
] AS fields
FROM lines
