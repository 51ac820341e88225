SELECT line_id, replace(replace(to_base64(encode(line_text)), '+', '-'), '/', '_') AS binary_data,
    '{"binary_data": "' || binary_data || '"}' AS envelope
FROM text_lines
