SELECT url_decode(symbol) AS symbol, count(*) AS sessions FROM ws_sessions
WHERE connected_at <= TIMESTAMPTZ '{active_as_of}+00'
  AND (disconnected_at IS NULL OR disconnected_at > TIMESTAMPTZ '{active_as_of}+00')
GROUP BY url_decode(symbol)
