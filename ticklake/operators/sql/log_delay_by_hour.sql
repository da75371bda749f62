WITH e AS ({entries}),
d AS (
  SELECT make_timestamp(ms // 3600000 * 3600000000) AS hour,
         ms - epoch_ms(try_strptime(created_at, '%Y-%m-%d %H:%M:%S')) AS delay
  FROM e
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY delay) AS place, count(*) OVER (PARTITION BY hour) AS n
  FROM d WHERE delay IS NOT NULL
)
SELECT hour, count(*) AS entries, min(delay) FILTER (place * 100 >= n * 50) AS p50_ms,
       min(delay) FILTER (place * 100 >= n * 95) AS p95_ms, min(delay) FILTER (place * 100 >= n * 99) AS p99_ms,
       max(delay) AS max_ms
FROM r GROUP BY hour
