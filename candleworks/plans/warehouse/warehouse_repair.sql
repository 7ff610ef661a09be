WITH missing AS (FROM raw_ohlcv EXCEPT ALL FROM landing_ohlcv),
surplus AS (FROM landing_ohlcv EXCEPT ALL FROM raw_ohlcv),
repaired AS (
    FROM raw_ohlcv UNION ALL FROM landing_ohlcv WHERE batch_id NOT IN (SELECT batch_id FROM raw_ohlcv)
),
fact AS (FROM repaired QUALIFY row_number() OVER {{newest_first}} = 1),
counted AS (
    SELECT batch_id,
        (SELECT count(*) FROM missing WHERE batch_id = b.batch_id) AS missing_rows,
        (SELECT count(*) FROM surplus WHERE batch_id = b.batch_id) AS surplus_rows,
        (SELECT count(*) FROM repaired WHERE batch_id = b.batch_id) AS landing_rows,
        (SELECT count(*) FROM fact WHERE batch_id = b.batch_id) AS fact_rows
    FROM (SELECT DISTINCT batch_id FROM repaired) b
)
SELECT batch_id,
    CASE
        WHEN batch_id NOT IN (SELECT batch_id FROM raw_ohlcv) THEN 'no_source'
        WHEN batch_id NOT IN (SELECT batch_id FROM landing_ohlcv) THEN 'loaded'
        WHEN missing_rows + surplus_rows = 0 THEN 'kept'
        ELSE 'replaced'
    END AS action,
    * EXCLUDE (batch_id)
FROM counted
