SELECT inspection_id,
    CASE WHEN draw < 0.8 THEN 'train' WHEN draw < 0.9 THEN 'validation' ELSE 'test' END AS split
FROM (
    SELECT *, ('0x' || md5(inspection_id::VARCHAR)[:8])::BIGINT / 2 ** 32 AS draw
    FROM inspections
)
