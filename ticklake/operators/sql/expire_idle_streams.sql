SELECT stream_key, entry_id FROM ({expired})
