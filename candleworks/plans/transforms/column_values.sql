SELECT row_number() OVER (ORDER BY count(*) DESC, symbol NULLS LAST)::INTEGER AS place, symbol,
    count(*) AS row_count
FROM landing_ohlcv
WHERE volume > 0
GROUP BY symbol
QUALIFY place <= 100
