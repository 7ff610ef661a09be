SELECT row_number() OVER () AS generated_number FROM landing_ohlcv
