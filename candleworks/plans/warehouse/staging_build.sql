SELECT * EXCLUDE (loaded_at) FROM landing_ohlcv
