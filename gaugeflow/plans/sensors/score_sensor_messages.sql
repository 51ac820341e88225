-- uses: wide_records
SELECT message_id, id, ts,
    0.05 + sum(coef * exp(-0.02 * list_distance([coalesce(x, 0) FOR x IN features], support) ** 2))
        AS prediction
FROM wide_records, kernel_model
WHERE list_count(features) = 50
GROUP BY ALL
