-- uses: header_checks log_verdicts
SELECT upload_id, coalesce(problem, status) AS status, serial, fault_pct, verdict
FROM header_checks JOIN log_verdicts ON origin = 'uploads' AND log_id = upload_id
