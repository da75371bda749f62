WITH e AS ({entries})
SELECT 'historical' AS phase, entry_id, price, volume, created_at, processed_at
FROM e WHERE stream_key = 'stock:{symbol}'
  AND NOT (ms > {snapshot_ms} OR (ms = {snapshot_ms} AND seq > {snapshot_seq}))
UNION ALL
SELECT 'live' AS phase, entry_id, price, volume, created_at, processed_at
FROM e WHERE stream_key = 'stock:{symbol}'
