WITH e AS ({entries}),
r AS (SELECT *, row_number() OVER (PARTITION BY stream_key ORDER BY ms DESC, seq DESC) AS rn FROM e)
SELECT substr(stream_key, 7) AS ticker, entry_id, TRY_CAST(price AS DOUBLE) AS price,
       TRY_CAST(volume AS INTEGER) AS volume, created_at
FROM r WHERE rn = 1
