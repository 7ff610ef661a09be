WITH counts AS (
    SELECT batch_id,
        count(*) FILTER (symbol IS NULL) AS symbol_not_null,
        count(*) FILTER (taker_buy_base IS NULL) AS taker_not_null,
        count(*) FILTER (close IS NULL) AS close_not_null,
        count(*) FILTER (volume < 0) AS volume_is_positive,
        count(*) FILTER (event_date = loaded_at::DATE) AS same_day_candles
    FROM landing_ohlcv
    GROUP BY batch_id
),
graded AS (
    SELECT *,
        CASE check_name
            WHEN 'symbol_not_null' THEN if(failures > 0, 'error', 'pass')
            WHEN 'taker_not_null' THEN if(failures > 0, 'warn', 'pass')
            WHEN 'close_not_null' THEN if(failures > 10, 'error', if(failures > 0, 'warn', 'pass'))
            WHEN 'volume_is_positive' THEN if(failures > 4, 'error', if(failures > 1, 'warn', 'pass'))
            WHEN 'same_day_candles' THEN if(failures = 0, 'error', if(failures < 4, 'warn', 'pass'))
        END AS status
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (batch_id)) INTO NAME check_name VALUE failures)
)
SELECT *, bool_and(status != 'error') OVER (PARTITION BY batch_id) AS batch_passed FROM graded
