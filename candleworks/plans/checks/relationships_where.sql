SELECT symbol, event_date, batch_id
FROM landing_ohlcv
ANTI JOIN (SELECT symbol FROM pair_listings WHERE status = 'TRADING') USING (symbol)
WHERE symbol IS NOT NULL AND volume > 0
