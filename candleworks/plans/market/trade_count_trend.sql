SELECT event_date, sum(number_of_trades)::BIGINT AS total_trades, count(number_of_trades) AS reporting_symbols
FROM {{current_candles}}
GROUP BY event_date
