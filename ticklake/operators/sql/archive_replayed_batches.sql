SELECT ticker, price, volume, created_at, count(*) AS rows, min(id) AS first_id, max(id) AS last_id
FROM stock_archive GROUP BY ticker, price, volume, created_at HAVING count(*) > 1
