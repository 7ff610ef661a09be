WITH updates AS (SELECT * FROM hourly_updates WHERE symbol IS NOT NULL AND open_time IS NOT NULL),
feed AS (
    SELECT symbol, count(DISTINCT open_time) AS hours, count(DISTINCT open_time::DATE) AS days,
        coalesce(max(high), 0) AS high
    FROM updates GROUP BY symbol
),
history AS (
    SELECT symbol, count(DISTINCT event_date) AS days, max(high) AS high
    FROM raw_ohlcv
    WHERE event_date BETWEEN (SELECT min(open_time)::DATE FROM updates) AND (SELECT max(open_time)::DATE FROM updates)
    GROUP BY symbol
),
paired AS (
    SELECT feed.*, coalesce(history.days, 0) AS history_days, coalesce(history.high, 0) AS history_high
    FROM feed LEFT JOIN history USING (symbol)
)
SELECT symbol, 'row_count' AS check_name, hours::DOUBLE AS feed_value, (24 * history_days)::DOUBLE AS history_value,
    feed_value = history_value AS passed
FROM paired
UNION ALL SELECT symbol, 'distinct_count', days, history_days, days = history_days FROM paired
UNION ALL SELECT symbol, 'aggregation', high, history_high, abs(high - history_high) <= 0.01 * abs(high) FROM paired
