WITH raw AS (
    SELECT * EXCLUDE (loaded_at) FROM raw_ohlcv
    UNION ALL
    SELECT * FROM {{ingested_rows}} WHERE batch_id NOT IN (SELECT batch_id FROM raw_ohlcv)
),
landing AS (
    SELECT * EXCLUDE (loaded_at) FROM landing_ohlcv
    UNION ALL
    SELECT * FROM raw WHERE batch_id NOT IN (SELECT batch_id FROM landing_ohlcv)
)
SELECT * EXCLUDE (batch_id), 1 AS row_num
FROM landing
QUALIFY row_number() OVER {{newest_first}} = 1
