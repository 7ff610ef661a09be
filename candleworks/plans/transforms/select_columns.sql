SELECT COLUMNS('.+') AS 'day_\0_src' FROM (SELECT * EXCLUDE (batch_id, loaded_at) FROM landing_ohlcv)
