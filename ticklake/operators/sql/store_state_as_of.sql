WITH x AS ({expired}),
r AS (SELECT *, row_number() OVER (PARTITION BY stream_key ORDER BY ms DESC, seq DESC) AS rn FROM x)
SELECT stream_key, entry_id, price, volume, created_at, processed_at
FROM r WHERE rn <= {max_len} AND ms >= {as_of_ms} - {max_age_ms}
