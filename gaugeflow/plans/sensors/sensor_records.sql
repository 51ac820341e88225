-- The valid two-sensor messages, decoded, with missing values as null.
-- uses: payload_headers
WITH patterns(layout, pattern) AS (
    VALUES ('required', '^(.{8})(.{8})$'), ('optional', '^(?:00(.{8})|02)(?:00(.{8})|02)$')
), cut AS (
    SELECT *, [regexp_extract(rest, pattern, 1), regexp_extract(rest, pattern, 2)] AS sensor_hex
    FROM payload_headers JOIN patterns USING (layout)
    WHERE feed = 'sensor' AND regexp_matches(rest, pattern)
), floats AS (
    SELECT *, [
        TRY_CAST('0x' || h[7:8] || h[5:6] || h[3:4] || h[1:2] AS UINTEGER)::BIT::FLOAT
        FOR h IN sensor_hex
    ] AS x
    FROM cut
)
SELECT message_id, publish_time, layout, payload, id, ts, sensor_hex,
    if(isfinite(x[1]), x[1], NULL) AS sensor1,
    if(isfinite(x[2]), x[2], NULL) AS sensor2
FROM floats
