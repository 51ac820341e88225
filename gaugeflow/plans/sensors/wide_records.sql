-- The valid fifty-sensor messages, decoded, with missing values as null.
-- uses: payload_headers
SELECT message_id, publish_time, layout, payload, id, ts, [
    if(isfinite(x), x::DOUBLE, NULL)
    FOR x IN [
        ('0x' || h[7:8] || h[5:6] || h[3:4] || h[1:2])::UINTEGER::BIT::FLOAT
        FOR h IN regexp_extract_all(rest, '.{8}')
    ]
] AS features
FROM payload_headers
WHERE feed = 'wide' AND length(rest) = 400
