SELECT self_test_risk AS risk, faulty
FROM inspections
WHERE faulty IN (0, 1) AND self_test_risk BETWEEN 0 AND 1
