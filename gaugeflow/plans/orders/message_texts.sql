-- Each distinct message with its text, which is null unless its data is readable.
SELECT DISTINCT message_id, publish_time, data_b64,
    CASE WHEN
        regexp_full_match(data_b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
    THEN try(decode(from_base64(data_b64))) END AS text
FROM work_messages
