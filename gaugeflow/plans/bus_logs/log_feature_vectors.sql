-- uses: scored_seconds
SELECT log_id, ts, features FROM scored_seconds WHERE origin = 'frames'
