-- uses: message_texts
SELECT message_id, publish_time,
    CASE WHEN data_b64 IS NULL THEN 'absent'
         WHEN text IS NULL THEN 'unreadable'
         ELSE 'ok' END AS status,
    if(data_b64 IS NULL, 'World', text) AS message_text
FROM message_texts
