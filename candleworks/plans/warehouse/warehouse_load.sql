SELECT * FROM landing_ohlcv
UNION ALL
SELECT * FROM raw_ohlcv WHERE batch_id NOT IN (SELECT batch_id FROM landing_ohlcv)
