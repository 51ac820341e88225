-- uses: first_serials
SELECT log_id, serial, serial_row_no
FROM (SELECT DISTINCT 'frames' AS origin, log_id FROM can_frames)
LEFT JOIN first_serials USING (origin, log_id)
