-- uses: sensor_records
SELECT message_id, unhex(
    array_to_string(flatten([
        [
            printf('%02X', (z >> (7 * k)) % 128 + if(z >> (7 * k) > 127, 128, 0))
            FOR k IN range(5) IF k = 0 OR z >> (7 * k) > 0
        ]
        FOR z IN [if(n < 0, -2 * n - 1, 2 * n) FOR n IN [id::BIGINT, ts::BIGINT]]
    ]), '')
    || if(sensor1 IS NULL, '02', '00' || sensor_hex[1])
    || if(sensor2 IS NULL, '02', '00' || sensor_hex[2])
) AS payload
FROM sensor_records
