-- uses: ascii_words
SELECT word, count(*) AS n_estimate
FROM ascii_words
GROUP BY ALL
HAVING 1000 * count(*) >= (SELECT count(*) FROM ascii_words)
