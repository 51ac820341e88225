-- uses: sensor_records
WITH cells AS (
    SELECT id, ts, sensor, arg_min(x, message_id) FILTER (x IS NOT NULL)::DOUBLE AS x
    FROM (SELECT *, unnest([1, 2]) AS sensor, unnest([sensor1, sensor2]) AS x FROM sensor_records)
    GROUP BY ALL
), known AS (
    SELECT * FROM cells WHERE x IS NOT NULL
), filled AS (
    SELECT c.id, c.ts, c.sensor,
        coalesce(c.x, a.x + (b.x - a.x) * (c.ts::BIGINT - a.ts) / (b.ts::BIGINT - a.ts), a.x, b.x)
            AS x
    FROM cells c
    ASOF LEFT JOIN known a ON c.id = a.id AND c.sensor = a.sensor AND c.ts > a.ts
    ASOF LEFT JOIN known b ON c.id = b.id AND c.sensor = b.sensor AND c.ts < b.ts
)
SELECT id, ts, max(x) FILTER (sensor = 1) AS sensor1, max(x) FILTER (sensor = 2) AS sensor2
FROM filled
GROUP BY ALL
