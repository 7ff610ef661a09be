-- One row per landed row and measure.
SELECT symbol, event_date, batch_id, column_name, value
FROM (SELECT * REPLACE (number_of_trades::DOUBLE AS number_of_trades) FROM landing_ohlcv)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    open, high, low, close, volume, quote_asset_volume, number_of_trades, taker_buy_base, taker_buy_quote
))
