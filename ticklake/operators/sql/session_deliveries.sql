WITH e AS ({entries}),
g AS (SELECT *, lag(ms) OVER (PARTITION BY stream_key ORDER BY ms, seq) AS prev_ms FROM e),
r AS (
  SELECT *, sum(CASE WHEN prev_ms IS NULL OR ms - prev_ms > {ttl_ms} THEN 1 ELSE 0 END)
              OVER (PARTITION BY stream_key ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM g
),
s AS (
  SELECT session_id, 'stock:' || url_decode(symbol) AS stream_key,
         epoch_us(connected_at) // 1000 AS c,
         epoch_us(coalesce(disconnected_at, TIMESTAMPTZ '{as_of}+00')) // 1000 AS d
  FROM ws_sessions
),
last AS (
  SELECT s.session_id, max(r.ms) AS last_ms, max(r.run) AS last_run
  FROM s JOIN r ON r.stream_key = s.stream_key AND r.ms <= s.c GROUP BY s.session_id
),
hist AS (
  SELECT s.session_id, count(*) AS n
  FROM s JOIN last ON last.session_id = s.session_id
         JOIN r ON r.stream_key = s.stream_key AND r.ms <= s.c AND r.run = last.last_run
  WHERE s.c - last.last_ms <= {ttl_ms}
  GROUP BY s.session_id
),
live AS (
  SELECT s.session_id, count(*) AS n
  FROM s JOIN r ON r.stream_key = s.stream_key AND r.ms > s.c AND r.ms <= s.d
  GROUP BY s.session_id
)
SELECT s.session_id, s.stream_key, CAST(coalesce(hist.n, 0) AS BIGINT) AS history_entries,
       CAST(coalesce(live.n, 0) AS BIGINT) AS live_entries
FROM s LEFT JOIN hist ON hist.session_id = s.session_id LEFT JOIN live ON live.session_id = s.session_id
