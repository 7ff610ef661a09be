SELECT symbol, row_number() OVER (ORDER BY sum(volume ORDER BY volume) DESC, symbol)::INTEGER AS place,
    sum(volume) AS total_volume, count(*) AS trading_days
FROM {{current_candles}}
GROUP BY symbol
HAVING total_volume IS NOT NULL
QUALIFY place <= 50
