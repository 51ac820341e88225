-- uses: upload_lines header_checks typed_rows
SELECT upload_id, coalesce(problem, 'ok') AS status,
    (SELECT count(*) FROM upload_lines l WHERE l.upload_id = h.upload_id AND row_no >= 0) AS n_rows,
    CASE WHEN problem IS NULL THEN (
        SELECT count(*) FROM typed_rows t
        WHERE origin = 'uploads' AND log_id = h.upload_id AND t.status <> 'ok'
    ) END AS n_malformed
FROM header_checks h
