SELECT * FROM {{parsed_candles}}
