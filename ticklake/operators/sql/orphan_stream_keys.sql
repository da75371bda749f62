SELECT stream_key, count(DISTINCT entry_id) AS entries
FROM log_entries
WHERE starts_with(stream_key, 'stock:')
  AND substr(stream_key, 7) NOT IN (SELECT ticker FROM symbols)
GROUP BY stream_key
