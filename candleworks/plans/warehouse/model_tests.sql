WITH nulls AS (
    SELECT 'staging' AS model, count(*) - count(COLUMNS(* EXCLUDE (batch_id, loaded_at))) FROM landing_ohlcv
    UNION ALL
    SELECT 'fact', count(*) - count(COLUMNS(* EXCLUDE (batch_id))) FROM {{latest_versions}}
)
SELECT *, failures = 0 AS passed
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
