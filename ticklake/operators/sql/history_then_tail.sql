WITH e AS ({entries})
SELECT CASE WHEN ms > {snapshot_ms} OR (ms = {snapshot_ms} AND seq > {snapshot_seq})
            THEN 'live' ELSE 'historical' END AS phase,
       entry_id, price, volume, created_at, processed_at
FROM e WHERE stream_key = 'stock:{symbol}'
