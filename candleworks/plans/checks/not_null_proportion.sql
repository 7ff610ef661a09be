SELECT symbol, count(*) AS row_count, count(taker_buy_base) / count(*) AS not_null_proportion
FROM landing_ohlcv
GROUP BY symbol
HAVING 100 * count(taker_buy_base) < 95 * count(*)
