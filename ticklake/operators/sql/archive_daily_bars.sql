WITH d AS (SELECT ticker, price, volume, created_at, min(id) AS id FROM stock_archive GROUP BY ALL)
SELECT ticker, CAST(created_at AS DATE) AS day, first(price ORDER BY created_at, id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY created_at, id) AS close,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(*) AS ticks
FROM d WHERE ticker IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
GROUP BY ticker, day
