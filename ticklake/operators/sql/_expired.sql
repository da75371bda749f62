-- Entries that survive the idle expiry at as_of.
WITH e AS ({entries_as_of}),
g AS (SELECT *, lag(ms) OVER (PARTITION BY stream_key ORDER BY ms, seq) AS prev_ms FROM e),
k AS (
  SELECT stream_key, max(ms) AS last_ms,
         max(CASE WHEN ms - prev_ms > {ttl_ms} THEN CAST(ms AS HUGEINT) * 1000000000 + seq END) AS restart
  FROM g GROUP BY stream_key
)
SELECT e.* FROM e JOIN k USING (stream_key)
WHERE {as_of_ms} - k.last_ms <= {ttl_ms}
  AND (k.restart IS NULL OR CAST(e.ms AS HUGEINT) * 1000000000 + e.seq >= k.restart)
