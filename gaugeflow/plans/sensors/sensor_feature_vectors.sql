-- uses: wide_records
SELECT message_id, id, ts, features FROM wide_records
