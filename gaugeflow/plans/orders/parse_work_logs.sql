-- uses: message_texts valid_logs
SELECT message_id,
    CASE WHEN text IS NULL THEN 'unreadable'
         WHEN riga IS NULL THEN 'invalid'
         WHEN quantity = 0 THEN 'zero'
         ELSE 'accepted' END AS status,
    riga, start_ts, end_ts, quantity, suit_id, employee_id, task_id
FROM message_texts LEFT JOIN valid_logs USING (message_id)
