SELECT DISTINCT stream_key, entry_id,
       'Price: $' || price || ' | Volume: ' || volume || ' | Time: ' || created_at AS line
FROM log_entries WHERE starts_with(stream_key, 'stock:')
