SELECT symbol, event_date, batch_id, column_name FROM {{landed_measures}} WHERE value IS NULL
UNION ALL SELECT symbol, event_date, batch_id, 'symbol' FROM landing_ohlcv WHERE symbol IS NULL
UNION ALL SELECT symbol, event_date, batch_id, 'event_date' FROM landing_ohlcv WHERE event_date IS NULL
