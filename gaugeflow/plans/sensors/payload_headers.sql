-- Each distinct message with the id and ts that start its payload, and the rest as hex.
WITH messages AS (
    SELECT DISTINCT 'sensor' AS feed, message_id, publish_time, layout, payload FROM sensor_messages
    UNION ALL
    SELECT DISTINCT 'wide', message_id, publish_time, 'wide', payload FROM wide_messages
), cut AS (
    SELECT *, regexp_extract(
        hex(payload),
        '^((?:[89A-F].){0,4}[0-7].)((?:[89A-F].){0,4}[0-7].)(.*)$',
        ['id', 'ts', 'rest']
    ) AS part
    FROM messages
), zigzags AS (
    SELECT *, [
        list_sum([
            (('0x' || substr(digits, 2 * k + 1, 2))::BIGINT & 127) << (7 * k)
            FOR k IN range(length(digits) // 2)
        ])::BIGINT
        FOR digits IN [part.id, part.ts]
    ] AS z
    FROM cut
    WHERE part.id <> ''
)
SELECT feed, message_id, publish_time, layout, payload, part.rest AS rest,
    TRY_CAST(if(z[1] % 2 = 0, z[1] // 2, -(z[1] + 1) // 2) AS INT) AS id,
    TRY_CAST(if(z[2] % 2 = 0, z[2] // 2, -(z[2] + 1) // 2) AS INT) AS ts
FROM zigzags
WHERE list_max(z) < 4294967296
