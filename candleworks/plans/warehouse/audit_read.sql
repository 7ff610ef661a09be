SELECT * FROM raw_ohlcv WHERE loaded_at::DATE = (SELECT min(loaded_at)::DATE FROM raw_ohlcv)
