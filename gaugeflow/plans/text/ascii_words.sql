-- One row per occurrence of a word.
SELECT file_name, event_time, unnest(regexp_extract_all(line_text, '[A-Za-z'']+')) AS word
FROM text_lines
