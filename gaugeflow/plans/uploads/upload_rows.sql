-- uses: upload_lines header_checks
SELECT upload_id, row_no,
    nullif(fields[time_at], '') AS recv_time,
    nullif(fields[id_at], '') AS can_id,
    nullif(fields[data_at], '') AS can_data
FROM upload_lines JOIN header_checks USING (upload_id)
WHERE row_no >= 0 AND problem IS NULL
