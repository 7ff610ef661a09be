SELECT batch_id,
    row_number() OVER (PARTITION BY batch_id ORDER BY quote_volume DESC, entry_number)::INTEGER AS place,
    symbol, quote_volume
FROM {{ticker_entries}}
WHERE ends_with(symbol, 'USDT')
    AND response_id IN (SELECT max(response_id) FROM {{classified_tickers}} WHERE entries IS NOT NULL GROUP BY batch_id)
QUALIFY place <= 50
