-- uses: message_texts
WITH pieces AS (
    SELECT message_id, publish_time, place, string_split(piece, ': ') AS part
    FROM (
        SELECT *, unnest(pieces) AS piece, unnest(range(len(pieces))) AS place
        FROM (SELECT *, string_split(text[2:-2], ', ') AS pieces FROM message_texts)
    )
), fields AS (
    SELECT message_id, publish_time,
        arg_max(part[2], place) FILTER (part[1] = 'order') AS number,
        arg_max(part[2], place) FILTER (part[1] = 'start') AS started,
        arg_max(part[2], place) FILTER (part[1] = 'end') AS ended,
        arg_max(part[2], place) FILTER (part[1] = 'quantity') AS amount,
        arg_max(part[2], place) FILTER (part[1] = 'suit') AS suit,
        arg_max(part[2], place) FILTER (part[1] = 'employee') AS employee_id,
        arg_max(part[2], place) FILTER (part[1] = 'task') AS task_id
    FROM pieces
    GROUP BY ALL
    HAVING min(len(part)) > 1
)
SELECT message_id, publish_time, number::BIGINT AS riga,
    make_timestamp((started::DECIMAL(30, 6) * 1000000)::BIGINT) AS start_ts,
    make_timestamp((ended::DECIMAL(30, 6) * 1000000)::BIGINT) AS end_ts,
    amount::BIGINT AS quantity, suit::BIGINT AS suit_id, employee_id, task_id
FROM fields
WHERE regexp_full_match(number, '-?\d{1,18}') AND regexp_full_match(suit, '-?\d{1,18}')
    AND regexp_full_match(amount, '-?\d{1,9}')
    AND regexp_full_match(started, '\d{1,10}(\.\d{1,6})?')
    AND regexp_full_match(ended, '\d{1,10}(\.\d{1,6})?')
    AND employee_id IS NOT NULL AND task_id IS NOT NULL
