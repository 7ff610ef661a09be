WITH candles AS {{current_candles}}
SELECT c.symbol, c.event_date, c.quote_asset_volume,
    d.quote_asset_volume AS same_date_volume, w.quote_asset_volume AS same_weekday_volume,
    c.quote_asset_volume / nullif(w.quote_asset_volume, 0) AS weekday_ratio
FROM candles c
LEFT JOIN candles d ON d.symbol = c.symbol AND d.event_date = (c.event_date - INTERVAL 1 YEAR)::DATE
LEFT JOIN candles w ON w.symbol = c.symbol AND w.event_date = c.event_date - 364
