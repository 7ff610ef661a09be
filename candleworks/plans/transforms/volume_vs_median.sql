SELECT symbol, event_date, batch_id, volume,
    median(volume) OVER (PARTITION BY symbol) AS median_volume, volume / nullif(median_volume, 0) AS ratio
FROM raw_ohlcv
