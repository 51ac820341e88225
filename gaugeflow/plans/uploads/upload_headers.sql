-- uses: upload_lines
SELECT upload_id, column_no::INT AS column_no, raw_name,
    replace(raw_name, ' ', '') AS stripped_name,
    column_no = min(column_no) OVER (PARTITION BY upload_id, stripped_name) AS is_first
FROM (
    SELECT upload_id, unnest(fields) AS raw_name, unnest(range(len(fields))) AS column_no
    FROM upload_lines
    WHERE row_no = -1
)
