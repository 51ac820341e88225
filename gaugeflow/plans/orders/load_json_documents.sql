-- DuckDB also takes trailing commas and NaN for JSON, so strictness has tests of its own.
WITH documents AS (
    SELECT DISTINCT message_id, if(json_valid(attributes_json), attributes_json, '{}') AS document
    FROM work_messages
)
SELECT message_id, member.key AS member_name, member.value ->> '$' AS member_value
FROM documents, json_each(document) AS member
WHERE json_type(document) = 'OBJECT'
QUALIFY member.id = max(member.id) OVER (PARTITION BY message_id, member.key)
    AND member.type = 'VARCHAR'
