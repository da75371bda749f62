SELECT DISTINCT "offset", key, value, "timestamp" FROM topic_messages
WHERE "partition" = {partition} ORDER BY "offset"
