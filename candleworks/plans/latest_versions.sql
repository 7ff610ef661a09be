-- The winning landed row of every symbol and date, null keys included.
SELECT * EXCLUDE (loaded_at)
FROM landing_ohlcv
QUALIFY row_number() OVER {{newest_first}} = 1
