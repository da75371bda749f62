WITH e AS ({entries_as_of}),
r AS (SELECT *, row_number() OVER (PARTITION BY stream_key ORDER BY ms DESC, seq DESC) AS rn FROM e),
kept AS (SELECT stream_key, count(*) AS n FROM r WHERE rn <= {max_len} AND ms >= {as_of_ms} - {max_age_ms} GROUP BY stream_key)
SELECT l.stream_key, CAST(coalesce(kept.n, 0) AS BIGINT) AS size
FROM (SELECT DISTINCT stream_key FROM e) l LEFT JOIN kept USING (stream_key)
