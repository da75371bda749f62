WITH e AS ({entries}),
mine AS (SELECT * FROM e WHERE stream_key = 'stock:{symbol}')
SELECT '{symbol}' AS symbol, count(*) AS entries,
       '{{"type":"historical","data":[' ||
       coalesce(string_agg(json_object('price', price, 'volume', volume, 'created_at', created_at,
                                       'processed_at', processed_at)::VARCHAR, ',' ORDER BY ms, seq), '') ||
       ']}}' AS frame
FROM mine
