-- Distinct, well-formed entries of ticker logs with their numeric id parts.
SELECT DISTINCT stream_key, entry_id, price, volume, created_at, processed_at,
       CAST(split_part(entry_id, '-', 1) AS BIGINT) AS ms,
       CAST(split_part(entry_id, '-', 2) AS BIGINT) AS seq
FROM log_entries
WHERE starts_with(stream_key, 'stock:') AND regexp_full_match(entry_id, '[0-9]+-[0-9]+')
