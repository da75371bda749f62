WITH e AS ({entries}),
s AS (
  SELECT 'stock:' || url_decode(symbol) AS stream_key,
         epoch_us(connected_at) // 1000 AS c, epoch_us(disconnected_at) // 1000 AS d
  FROM ws_sessions
)
SELECT date_trunc('hour', make_timestamp(e.ms * 1000)) AS hour, count(*) AS frames
FROM e JOIN s ON s.stream_key = e.stream_key AND s.c < e.ms AND (s.d IS NULL OR s.d >= e.ms)
GROUP BY 1
