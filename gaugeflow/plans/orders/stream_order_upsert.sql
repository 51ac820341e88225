-- uses: merge_work_logs
SELECT * EXCLUDE (merge_action) FROM merge_work_logs
