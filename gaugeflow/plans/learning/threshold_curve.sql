-- uses: self_tests
SELECT DISTINCT risk AS threshold,
    (sum(faulty) OVER (ORDER BY risk DESC))::BIGINT AS true_pos,
    (sum(1 - faulty) OVER (ORDER BY risk DESC))::BIGINT AS false_pos,
    true_pos / (true_pos + false_pos) AS precision_rate,
    true_pos / nullif(sum(faulty) OVER (), 0) AS recall_rate,
    false_pos / nullif(sum(1 - faulty) OVER (), 0) AS false_pos_rate
FROM self_tests
