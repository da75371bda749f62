SELECT id, count(*) AS rows FROM stock_archive GROUP BY id HAVING count(*) > 1 OR id IS NULL
