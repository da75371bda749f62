WITH e AS ({entries}),
page AS (
  SELECT * FROM e
  WHERE stream_key = 'stock:{symbol}'
    AND (ms > {cursor_ms} OR (ms = {cursor_ms} AND seq > {cursor_seq}))
  ORDER BY ms, seq LIMIT {count}
)
SELECT CAST(row_number() OVER (ORDER BY ms, seq) AS INTEGER) AS position,
       entry_id, price, volume, created_at, processed_at
FROM page
