-- A window over the versions of one candle. DuckDB sorts nulls last in both directions.
PARTITION BY symbol, event_date
ORDER BY batch_id DESC, open DESC, high DESC, low DESC, close DESC, volume DESC,
    quote_asset_volume DESC, number_of_trades DESC, taker_buy_base DESC, taker_buy_quote DESC
