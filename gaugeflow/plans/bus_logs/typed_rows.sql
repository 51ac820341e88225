-- Log rows with their texts parsed; payload_hex starts at byte 0.
-- uses: log_rows
WITH texts AS (
    SELECT origin, log_id, row_no,
        lower(trim(can_id, ' ')) AS i, trim(can_data, ' ') AS d, trim(recv_time, ' ') AS t
    FROM log_rows
), typed AS (
    SELECT origin, log_id, row_no,
        CASE WHEN regexp_full_match(i, '0|[1-9][0-9]*|0x[0-9a-f]+|0b[01]+')
                 THEN TRY_CAST(i AS BIGINT)
             WHEN regexp_full_match(i, '0o0*[0-7]{1,21}') THEN list_reduce(
                 [TRY_CAST(digit AS BIGINT) FOR digit IN string_split(i[3:], '')],
                 lambda n, digit: 8 * n + digit)
        END AS frame_id,
        CASE WHEN regexp_full_match(d, '(?s)..([0-9a-fA-F]{2}){0,8}') THEN coalesce(
            array_to_string(list_reverse(regexp_extract_all(upper(d[3:]), '..')), ''), '')
        END AS payload_hex,
        CASE WHEN
            regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND t NOT LIKE '0000%' THEN TRY_CAST(t AS TIMESTAMP)
        END AS ts
    FROM texts
)
SELECT *, CASE WHEN frame_id IS NULL THEN 'bad_id'
               WHEN payload_hex IS NULL THEN 'bad_data'
               WHEN ts IS NULL THEN 'bad_time'
               ELSE 'ok' END AS status
FROM typed
