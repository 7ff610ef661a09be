SELECT symbol, min(close) AS constant_value, count(*) AS row_count
FROM landing_ohlcv
GROUP BY symbol
HAVING count(DISTINCT close) = 1
