-- Each accepted log with its place among its order's logs, and that order as it was before them.
-- uses: valid_logs
SELECT l.*, row_number() OVER (PARTITION BY riga ORDER BY publish_time, message_id) AS change_no,
    o.id AS order_id, o.actual_start, o.progress
FROM valid_logs l
LEFT JOIN (SELECT * FROM app_order QUALIFY id = min(id) OVER (PARTITION BY riga)) o USING (riga)
WHERE quantity <> 0
