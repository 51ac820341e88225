-- uses: distinct_frames
SELECT log_id, row_no, frame_id, ts, n_frames FROM distinct_frames WHERE origin = 'frames'
