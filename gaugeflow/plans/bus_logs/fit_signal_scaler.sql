-- uses: decode_can_signals
SELECT regexp_replace(lower(signal_name), '[^a-z0-9]', '_', 'g') AS feature,
    count(*) AS n,
    favg(signal_value) AS center,
    if(count(DISTINCT signal_value) = 1, 1, stddev_pop(signal_value)) AS spread,
    min(signal_value) AS min_value,
    max(signal_value) AS max_value
FROM decode_can_signals
WHERE signal_value IS NOT NULL
GROUP BY signal_name
