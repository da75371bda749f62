SELECT DISTINCT "partition", "offset", value FROM topic_messages
WHERE value IS NOT NULL AND octet_length(value) > 0
