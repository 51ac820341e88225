-- uses: matched_logs
SELECT message_id, riga, change_no,
    if(order_id IS NULL AND change_no = 1, 'inserted', 'updated') AS merge_action,
    coalesce(actual_start, first(start_ts) OVER so_far) AS actual_start,
    end_ts AS actual_end,
    (coalesce(progress, 0) + sum(quantity) OVER so_far)::BIGINT AS progress
FROM matched_logs
WINDOW so_far AS (PARTITION BY riga ORDER BY change_no)
