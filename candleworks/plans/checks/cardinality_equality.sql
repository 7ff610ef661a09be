SELECT *
FROM (
    SELECT 'raw' AS side, event_date, count(*) AS num_rows FROM raw_ohlcv GROUP BY event_date
    UNION ALL
    SELECT 'landing', event_date, count(*) FROM landing_ohlcv GROUP BY event_date
)
QUALIFY count(*) OVER (PARTITION BY event_date, num_rows) = 1
