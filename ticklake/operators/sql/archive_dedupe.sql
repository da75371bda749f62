SELECT id, ticker, price, volume, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, price, volume, created_at ORDER BY id) AS rn
  FROM stock_archive
) WHERE rn = 1
