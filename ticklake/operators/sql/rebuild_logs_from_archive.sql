WITH d AS (SELECT ticker, price, volume, created_at, min(id) AS id FROM stock_archive GROUP BY ALL),
k AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY id DESC) AS back
  FROM d
  WHERE ticker IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND NOT isnan(price)
    AND created_at BETWEEN make_timestamp(({as_of_ms} - {max_age_ms}) * 1000) AND make_timestamp({as_of_ms} * 1000)
)
SELECT id, 'stock:' || ticker AS stream_key, row_number() OVER (PARTITION BY ticker ORDER BY id) AS position,
       price, volume, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM k WHERE back <= {max_len}
