SELECT feed, response_id, batch_id, copies,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN entries IS NULL THEN 'bad_payload'
        WHEN feed = 'candle' AND symbol IS NULL THEN 'no_symbol'
        WHEN len(entries) = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict,
    len(entries)::INTEGER AS elements
FROM (
    SELECT 'ticker' AS feed, * FROM {{classified_tickers}}
    UNION ALL BY NAME
    SELECT 'candle' AS feed, * FROM {{classified_candles}}
)
