SELECT
    CASE
        WHEN number_of_trades < 0 THEN 0
        WHEN number_of_trades >= 50000 THEN 26
        ELSE number_of_trades // 2000 + 1
    END::INTEGER AS bucket,
    count(*) AS candles, min(number_of_trades) AS min_trades, max(number_of_trades) AS max_trades
FROM {{current_candles}}
GROUP BY bucket
