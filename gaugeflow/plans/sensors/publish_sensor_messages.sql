WITH records AS (
    SELECT inspection_id, sensors,
        TRY_CAST(device_id AS INT) AS id,
        TRY_CAST(floor(epoch_us(inspected_at) / 1e6) AS INT) AS ts
    FROM inspections
    WHERE len(sensors) = 50 AND len([x FOR x IN sensors IF isfinite(x)]) = 50
)
SELECT inspection_id, unhex(
    array_to_string(flatten([
        [
            printf('%02X', (z >> (7 * k)) % 128 + if(z >> (7 * k) > 127, 128, 0))
            FOR k IN range(5) IF k = 0 OR z >> (7 * k) > 0
        ]
        FOR z IN [if(n < 0, -2 * n - 1, 2 * n) FOR n IN [id::BIGINT, ts::BIGINT]]
    ]), '')
    || array_to_string([
        h[7:8] || h[5:6] || h[3:4] || h[1:2] FOR h IN [hex(x::BIT::BLOB) FOR x IN sensors]
    ], '')
) AS payload, octet_length(payload)::INT AS payload_bytes
FROM records
WHERE id IS NOT NULL AND ts IS NOT NULL
