-- The served kernel model's decision value for each inspection with complete sensors.
SELECT inspection_id, faulty,
    0.05 + sum(coef * exp(-0.02 * list_distance(x, support) ** 2)) AS decision
FROM (
    SELECT inspection_id, faulty, [v::DOUBLE FOR v IN sensors IF isfinite(v)] AS x
    FROM inspections
    WHERE len(sensors) = 50 AND len(x) = 50
), kernel_model
GROUP BY ALL
