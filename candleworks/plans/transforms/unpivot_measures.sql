SELECT symbol, event_date, field_name, value
FROM (SELECT * REPLACE (number_of_trades::DOUBLE AS number_of_trades) FROM {{current_candles}})
UNPIVOT INCLUDE NULLS (value FOR field_name IN (
    open, high, low, close, volume, quote_asset_volume, number_of_trades, taker_buy_base, taker_buy_quote
))
