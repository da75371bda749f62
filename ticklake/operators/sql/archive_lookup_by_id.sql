SELECT id, ticker, price, volume, created_at FROM stock_archive
WHERE id IN (
  SELECT max(id) FROM stock_archive GROUP BY ticker, price, volume, created_at HAVING count(*) > 1
)
