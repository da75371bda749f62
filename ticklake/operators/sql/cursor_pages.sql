WITH e AS ({entries}),
r AS (SELECT stream_key, entry_id, row_number() OVER (PARTITION BY stream_key ORDER BY ms, seq) AS pos FROM e)
SELECT stream_key, entry_id, CAST((pos - 1) // {count} + 1 AS BIGINT) AS page,
       CAST((pos - 1) % {count} + 1 AS INTEGER) AS position
FROM r
