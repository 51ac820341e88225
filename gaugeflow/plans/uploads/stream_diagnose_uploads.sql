-- uses: diagnose_uploads
SELECT *, printf('Probability of faulty ISO Board: %.2f %%', fault_pct) AS reply
FROM diagnose_uploads
