WITH e AS ({entries_as_of})
SELECT stream_key, entry_id FROM e WHERE ms >= {as_of_ms} - {max_age_ms}
