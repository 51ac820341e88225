-- uses: diagnose_uploads
SELECT serial, count(*) AS n_uploads,
    count(*) FILTER (verdict = 'ISO Fault') AS n_faults,
    max(fault_pct) AS max_fault_pct,
    last(upload_id ORDER BY uploaded_at, upload_id) AS last_upload_id,
    last(fault_pct ORDER BY uploaded_at, upload_id) AS last_fault_pct,
    last(verdict ORDER BY uploaded_at, upload_id) AS last_verdict
FROM diagnose_uploads JOIN can_uploads USING (upload_id)
WHERE status = 'ok' AND serial IS NOT NULL
GROUP BY serial
