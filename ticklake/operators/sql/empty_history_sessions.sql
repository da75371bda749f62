SELECT session_id, symbol FROM ws_sessions
WHERE 'stock:' || url_decode(symbol) NOT IN (SELECT stream_key FROM log_entries)
