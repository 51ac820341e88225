-- uses: matched_logs
SELECT riga,
    (SELECT coalesce(max(id), 0) FROM app_order)
        + row_number() OVER (ORDER BY publish_time, message_id) AS id,
    message_id AS first_message_id, start_ts AS actual_start, suit_id
FROM matched_logs
WHERE order_id IS NULL AND change_no = 1
