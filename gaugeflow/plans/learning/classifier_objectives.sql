-- The ROC area is summed here as trapezoids under the curve.
-- uses: self_tests threshold_curve
WITH steps AS (
    SELECT *,
        recall_rate - lag(recall_rate, 1, 0) OVER falling AS recall_gain,
        false_pos_rate - lag(false_pos_rate, 1, 0) OVER falling AS false_pos_gain
    FROM threshold_curve
    WHERE recall_rate IS NOT NULL AND false_pos_rate IS NOT NULL
    WINDOW falling AS (ORDER BY threshold DESC)
)
SELECT (SELECT count(*) FROM self_tests) AS n,
    CASE WHEN count(*) > 0 THEN (
        SELECT avg(-ln(greatest(if(faulty = 1, risk, 1 - risk), 1e-15))) FROM self_tests
    ) END AS log_loss,
    sum(false_pos_gain * (recall_rate - recall_gain / 2)) AS roc_area,
    sum(precision_rate * recall_gain) AS pr_area,
    max(precision_rate) FILTER (recall_rate >= 0.5) AS precision_at_recall,
    max(if(precision_rate >= 0.5, recall_rate, 0)) AS recall_at_precision
FROM steps
