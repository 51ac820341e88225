-- Each order in the state that its last log left it in.
-- uses: order_change_history append_work_events new_order_ids
WITH last_states AS (
    SELECT order_id AS id, actual_start, actual_end, progress
    FROM order_change_history JOIN append_work_events USING (message_id)
    QUALIFY change_no = max(change_no) OVER (PARTITION BY riga)
)
SELECT id, riga, status, priority,
    coalesce(s.actual_start, o.actual_start) AS actual_start,
    coalesce(s.actual_end, o.actual_end) AS actual_end,
    coalesce(s.progress, o.progress) AS progress,
    suit_id, if(s.id IS NULL, 'unchanged', 'updated') AS merge_action
FROM app_order o LEFT JOIN last_states s USING (id)
UNION ALL
SELECT id, riga, 2, 2, s.actual_start, actual_end, progress, suit_id, 'inserted'
FROM new_order_ids JOIN last_states s USING (id)
