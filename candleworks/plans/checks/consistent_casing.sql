SELECT lower(symbol) AS lower_symbol, count(DISTINCT symbol) AS spellings, count(*) AS row_count
FROM landing_ohlcv
GROUP BY lower_symbol
HAVING spellings > 1
