WITH raw AS (SELECT * EXCLUDE (loaded_at) FROM raw_ohlcv),
landed AS (SELECT * EXCLUDE (loaded_at) FROM landing_ohlcv)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM raw EXCEPT FROM landed)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM landed EXCEPT FROM raw)
