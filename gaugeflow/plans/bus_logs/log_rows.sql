-- The rows of both kinds of log: those of can_frames, and those cut from uploads.
-- uses: upload_rows
SELECT 'frames' AS origin, log_id, row_no, recv_time, can_id, can_data FROM can_frames
UNION ALL
SELECT 'uploads', upload_id, row_no, recv_time, can_id, can_data FROM upload_rows
