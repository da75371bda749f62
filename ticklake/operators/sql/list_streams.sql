SELECT DISTINCT stream_key FROM log_entries WHERE starts_with(stream_key, 'stock:')
