WITH candles AS {{current_candles}},
days AS (
    SELECT symbol, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM candles GROUP BY symbol
)
SELECT d.symbol, d.event_date, c.batch_id IS NOT NULL AS has_candle, p.close,
    (d.event_date - p.event_date)::INTEGER AS days_stale,
    CASE WHEN has_candle THEN c.volume ELSE 0 END AS volume
FROM days d
LEFT JOIN candles c ON d.symbol = c.symbol AND d.event_date = c.event_date
ASOF LEFT JOIN (SELECT * FROM candles WHERE close IS NOT NULL) p
    ON d.symbol = p.symbol AND d.event_date >= p.event_date
