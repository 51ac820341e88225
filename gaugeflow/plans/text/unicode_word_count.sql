SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line_text, '[\p{L}\p{N}_'']+')) AS word FROM text_lines)
GROUP BY ALL
