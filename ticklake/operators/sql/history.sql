WITH e AS ({entries})
SELECT row_number() OVER (ORDER BY ms, seq) AS position, entry_id, price, volume, created_at, processed_at
FROM e WHERE stream_key = 'stock:{symbol}'
ORDER BY position
