SELECT stream_key, count(DISTINCT entry_id) AS size
FROM log_entries WHERE starts_with(stream_key, 'stock:') GROUP BY stream_key
