SELECT * FROM raw_ohlcv
