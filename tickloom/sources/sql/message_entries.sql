-- The last value of each top-level key of the messages that are JSON objects.
-- uses: message_texts
SELECT message_id, publish_time, e.key AS field, e.value ->> '$' AS content,
    CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(e.type) END AS json_type
FROM message_texts, json_each(body) AS e
WHERE json_type(body) = 'OBJECT'
QUALIFY e.id = max(e.id) OVER (PARTITION BY message_id, e.key)
