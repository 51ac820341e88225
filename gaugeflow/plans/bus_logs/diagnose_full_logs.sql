-- uses: log_verdicts
SELECT * EXCLUDE (origin) FROM log_verdicts WHERE origin = 'frames'
