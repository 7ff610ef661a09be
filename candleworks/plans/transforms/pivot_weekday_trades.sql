SELECT symbol,
    sum(if(isodow(event_date) = 1, number_of_trades, 0))::BIGINT AS trades_monday,
    sum(if(isodow(event_date) = 2, number_of_trades, 0))::BIGINT AS trades_tuesday,
    sum(if(isodow(event_date) = 3, number_of_trades, 0))::BIGINT AS trades_wednesday,
    sum(if(isodow(event_date) = 4, number_of_trades, 0))::BIGINT AS trades_thursday,
    sum(if(isodow(event_date) = 5, number_of_trades, 0))::BIGINT AS trades_friday,
    sum(if(isodow(event_date) = 6, number_of_trades, 0))::BIGINT AS trades_saturday,
    sum(if(isodow(event_date) = 7, number_of_trades, 0))::BIGINT AS trades_sunday
FROM {{current_candles}}
GROUP BY symbol
