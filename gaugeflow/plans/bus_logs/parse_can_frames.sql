-- uses: typed_rows
SELECT log_id, row_no, status, frame_id, payload_hex, ts FROM typed_rows WHERE origin = 'frames'
