-- The signals present in each decodable frame, put together bit by bit.
-- Uploads count with their first 10,000 rows.
-- uses: typed_rows
WITH layouts AS (
    SELECT *, if(
        byte_order = 'little',
        [start_bit + k FOR k IN range(bit_length)],
        list_reverse([xor(xor(start_bit, 7) + k, 7) FOR k IN range(bit_length)])
    ) AS bits_from_lowest
    FROM can_signals
    WHERE is_kept
), frames AS (
    SELECT *, [('0x' || pair)::INT FOR pair IN regexp_extract_all(payload_hex, '..')] AS bytes
    FROM typed_rows
    WHERE status = 'ok' AND (origin = 'frames' OR row_no < 10000)
), unsigned AS (
    SELECT *, list_sum(list_transform(
        bits_from_lowest,
        lambda b, place: ((bytes[b // 8 + 1] >> (b % 8)) & 1)::HUGEINT << (place - 1)
    )) AS bits
    FROM frames JOIN layouts USING (frame_id)
    WHERE len(bytes) >= frame_bytes
), raws AS (
    SELECT *,
        if(is_signed AND bits >> (bit_length - 1) = 1, bits - (1::HUGEINT << bit_length), bits)
            AS raw,
        TRY_CAST(bits AS UINTEGER)::BIT::FLOAT::DOUBLE AS as_float
    FROM unsigned
)
SELECT origin, log_id, row_no, frame_id, ts, signal_name,
    CASE WHEN choices IS NOT NULL THEN NULL
         WHEN is_float THEN if(isfinite(as_float), as_float, NULL)
         ELSE raw::DOUBLE * value_factor + value_offset END AS signal_value,
    CASE WHEN choices IS NOT NULL
         THEN coalesce([c.choice FOR c IN choices IF c.code = raw][1], raw::VARCHAR)
    END AS choice_label
FROM raws r
WHERE selector_name IS NULL OR EXISTS (
    SELECT 1 FROM raws s
    WHERE s.origin = r.origin AND s.log_id = r.log_id AND s.row_no = r.row_no
        AND s.signal_name = r.selector_name AND s.raw = r.selector_code
)
