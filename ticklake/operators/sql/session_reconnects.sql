WITH e AS ({entries}),
g AS (SELECT *, lag(ms) OVER (PARTITION BY stream_key ORDER BY ms, seq) AS prev_ms FROM e),
r AS (
  SELECT *, sum(CASE WHEN prev_ms IS NULL OR ms - prev_ms > {ttl_ms} THEN 1 ELSE 0 END)
              OVER (PARTITION BY stream_key ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM g
),
s AS (
  SELECT socket_id, viewer_id, 'stock:' || url_decode(symbol) AS stream_key, epoch_us(connected_at) // 1000 AS c,
         coalesce(epoch_us(disconnected_at) // 1000, 9000000000000000) AS d
  FROM viewer_sockets
),
o AS (
  SELECT *, max(d) OVER (PARTITION BY viewer_id, stream_key ORDER BY c, socket_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_end
  FROM s
),
n AS (
  SELECT *, sum(CASE WHEN earlier_end IS NULL OR c - earlier_end > 60000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY viewer_id, stream_key ORDER BY c, socket_id ROWS UNBOUNDED PRECEDING) AS visit
  FROM o
),
v AS (
  SELECT *, first(socket_id) OVER w AS session_id, row_number() OVER w - 1 AS reconnect_no
  FROM n WINDOW w AS (PARTITION BY viewer_id, stream_key, visit ORDER BY c, socket_id)
),
last AS (
  SELECT v.socket_id, max(r.ms) AS last_ms, max(r.run) AS last_run
  FROM v JOIN r ON r.stream_key = v.stream_key AND r.ms <= v.c WHERE v.reconnect_no > 0 GROUP BY v.socket_id
),
h AS (
  SELECT v.socket_id, count(*) AS n, count(*) FILTER (r.ms <= v.earlier_end) AS again
  FROM v JOIN last ON last.socket_id = v.socket_id
         JOIN r ON r.stream_key = v.stream_key AND r.ms <= v.c AND r.run = last.last_run
  WHERE v.c - last.last_ms <= {ttl_ms}
  GROUP BY v.socket_id
)
SELECT v.socket_id, v.session_id, v.reconnect_no, coalesce(h.n, 0) AS history_entries, coalesce(h.again, 0) AS repeated_entries
FROM v LEFT JOIN h ON h.socket_id = v.socket_id WHERE v.reconnect_no > 0
