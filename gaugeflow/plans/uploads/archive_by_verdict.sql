-- uses: diagnose_uploads
SELECT upload_id, verdict,
    coalesce(serial::VARCHAR, 'None') || strftime(uploaded_at, '_%Y_%m_%d_%H_%M.csv') AS file_name,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM diagnose_uploads JOIN can_uploads USING (upload_id)
WHERE status = 'ok'
