-- uses: matched_logs new_order_ids
SELECT message_id, start_ts, end_ts, employee_id, task_id, quantity,
    coalesce(order_id, id) AS order_id
FROM matched_logs LEFT JOIN new_order_ids USING (riga)
