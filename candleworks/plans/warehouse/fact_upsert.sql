WITH first_run AS (
    SELECT * FROM landing_ohlcv WHERE loaded_at < TIMESTAMP '2025-03-06'
    QUALIFY row_number() OVER {{newest_first}} = 1
),
second_run AS (
    SELECT * FROM landing_ohlcv WHERE loaded_at >= TIMESTAMP '2025-03-06'
    QUALIFY row_number() OVER {{newest_first}} = 1
)
SELECT * EXCLUDE (batch_id, loaded_at, run), 1 AS row_num,
    CASE WHEN count(*) OVER candle = 2 THEN 'replaced' WHEN run = 1 THEN 'kept' ELSE 'inserted' END AS merge_action
FROM (SELECT *, 1 AS run FROM first_run UNION ALL SELECT *, 2 FROM second_run)
WINDOW candle AS (PARTITION BY symbol, event_date)
QUALIFY run = max(run) OVER candle
