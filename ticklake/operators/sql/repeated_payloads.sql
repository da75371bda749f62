WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_messages
  WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records
FROM rec GROUP BY "partition", key, value HAVING count(*) > 1
