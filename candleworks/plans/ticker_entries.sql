SELECT response_id, entry_number::INTEGER AS entry_number, batch_id, fetched_at,
    entry ->> '$.symbol' AS symbol, (entry ->> '$.quoteVolume')::DOUBLE AS quote_volume
FROM (
    SELECT response_id, batch_id, fetched_at,
        unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_number
    FROM {{classified_tickers}}
)
