WITH candles AS {{current_candles}},
days AS (
    SELECT 'symbol' AS scope, symbol, event_date FROM candles
    UNION
    SELECT 'market', NULL, event_date FROM candles
),
periods AS (
    SELECT scope, symbol, interval_days,
        min(event_date) + unnest(range(0, max(event_date) - min(event_date), interval_days))::INTEGER AS period_start
    FROM days, (VALUES (1), (7)) AS lengths (interval_days)
    GROUP BY scope, symbol, interval_days
)
SELECT *
FROM periods p
ANTI JOIN days d ON d.symbol IS NOT DISTINCT FROM p.symbol
    AND event_date >= period_start AND event_date < period_start + interval_days
