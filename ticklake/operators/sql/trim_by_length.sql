WITH e AS ({entries_as_of}),
r AS (SELECT *, row_number() OVER (PARTITION BY stream_key ORDER BY ms DESC, seq DESC) AS rn FROM e)
SELECT stream_key, entry_id FROM r WHERE rn <= {max_len}
