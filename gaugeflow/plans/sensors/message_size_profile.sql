-- uses: sensor_records wide_records
SELECT layout, id, count(*) AS n_messages,
    min(n)::INT AS min_bytes, max(n)::INT AS max_bytes, sum(n)::BIGINT AS total_bytes
FROM (
    SELECT layout, id, octet_length(payload) AS n FROM sensor_records
    UNION ALL
    SELECT layout, id, octet_length(payload) FROM wide_records
)
GROUP BY ALL
