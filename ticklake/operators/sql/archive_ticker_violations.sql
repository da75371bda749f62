SELECT ticker, count(*) AS rows FROM stock_archive WHERE ticker IS NOT NULL
GROUP BY ticker HAVING count(*) > 1
