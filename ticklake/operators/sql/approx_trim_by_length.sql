WITH e AS ({entries_as_of}),
n AS (SELECT stream_key, count(*) AS n FROM e GROUP BY stream_key)
SELECT stream_key, CAST(n - (greatest(n - {max_len}, 0) // 100) * 100 AS BIGINT) AS size FROM n
