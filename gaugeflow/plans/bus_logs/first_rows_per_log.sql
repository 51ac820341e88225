SELECT log_id, row_no, row_number() OVER (PARTITION BY log_id ORDER BY row_no) - 1 AS seq_no,
    recv_time, can_id, can_data
FROM can_frames
QUALIFY seq_no < 10000
