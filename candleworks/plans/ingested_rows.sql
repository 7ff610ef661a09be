SELECT symbol, event_date, open, high, low, close, volume, quote_asset_volume, number_of_trades,
    taker_buy_base, taker_buy_quote, batch_id
FROM {{chosen_candles}}
