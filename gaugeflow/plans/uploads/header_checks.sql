-- Where each upload has its required columns, counting from 1, and which one it lacks first.
-- uses: upload_headers
SELECT upload_id,
    min(column_no) FILTER (stripped_name = 'ID') + 1 AS id_at,
    min(column_no) FILTER (stripped_name = 'data') + 1 AS data_at,
    min(column_no) FILTER (stripped_name = 'Recvtime') + 1 AS time_at,
    CASE WHEN id_at IS NULL THEN 'no_id'
         WHEN data_at IS NULL THEN 'no_data'
         WHEN time_at IS NULL THEN 'no_time' END AS problem
FROM can_uploads LEFT JOIN upload_headers USING (upload_id)
GROUP BY upload_id
