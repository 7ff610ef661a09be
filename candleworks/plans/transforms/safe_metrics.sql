SELECT symbol, event_date, batch_id,
    coalesce(high, 0) + coalesce(low, 0) + coalesce(close, 0) AS price_sum,
    coalesce(volume, 0) - coalesce(taker_buy_base, 0) AS taker_sell_base,
    quote_asset_volume / nullif(volume, 0) AS mean_price,
    quote_asset_volume / nullif(number_of_trades, 0) AS mean_trade_value
FROM landing_ohlcv
