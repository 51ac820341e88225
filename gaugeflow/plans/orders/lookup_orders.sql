-- uses: matched_logs
SELECT message_id, riga, order_id, actual_start, progress FROM matched_logs
