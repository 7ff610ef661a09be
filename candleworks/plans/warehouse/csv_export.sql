SELECT * EXCLUDE (response_id, batch_id, symbol, event_date), symbol FROM {{chosen_candles}}
