WITH e AS ({entries}),
g AS (SELECT stream_key, ms, ms - lag(ms) OVER (PARTITION BY stream_key ORDER BY ms, seq) AS gap FROM e),
l AS (
  SELECT *, 1 + count(*) FILTER (gap > {ttl_ms}) OVER (PARTITION BY stream_key ORDER BY ms) AS life FROM g
)
SELECT stream_key, life, min(ms) AS first_ms, max(ms) AS last_ms, count(*) AS entries,
       CASE WHEN max(ms) + {ttl_ms} < (SELECT max(ms) FROM e) THEN max(ms) + {ttl_ms} END AS expired_ms
FROM l GROUP BY stream_key, life
