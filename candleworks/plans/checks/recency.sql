SELECT symbol, max(event_date) AS most_recent, DATE '2025-03-11' AS threshold
FROM landing_ohlcv
GROUP BY symbol
HAVING most_recent < threshold
