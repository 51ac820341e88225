-- The ROC area is taken here from the mean ranks of the faulty rows.
-- uses: inspection_decisions
WITH ranked AS (
    SELECT *, (rank() OVER (ORDER BY decision) + count(*) OVER (ORDER BY decision)) / 2 AS place
    FROM (SELECT faulty, round(decision, 11) AS decision FROM inspection_decisions)
    WHERE faulty IN (0, 1)
)
SELECT count(*) FILTER (faulty = 1 AND decision > 0) AS true_pos,
    count(*) FILTER (faulty = 0 AND decision > 0) AS false_pos,
    count(*) FILTER (faulty = 0 AND decision <= 0) AS true_neg,
    count(*) FILTER (faulty = 1 AND decision <= 0) AS false_neg,
    (avg(place) FILTER (faulty = 1) - (sum(faulty) + 1) / 2) / nullif(sum(1 - faulty), 0)
        AS roc_area
FROM ranked
