-- uses: first_readings
SELECT log_id, ts,
    regexp_replace(lower(signal_name || '_' || label), '[^a-z0-9]', '_', 'g') AS feature,
    (choice_label = label)::INT AS indicator
FROM first_readings
JOIN (SELECT DISTINCT log_id, signal_name, choice_label AS label FROM first_readings)
    USING (log_id, signal_name)
WHERE label IS NOT NULL
