SELECT * EXCLUDE (loaded_at)
FROM landing_ohlcv
WHERE symbol IS NOT NULL AND event_date IS NOT NULL AND high >= low
    AND COLUMNS(* EXCLUDE (symbol, event_date, batch_id, loaded_at)) >= 0
QUALIFY row_number() OVER {{newest_first}} = 1
