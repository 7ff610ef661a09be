WITH days AS (
    SELECT event_date, count(DISTINCT batch_id) AS batches, count(DISTINCT symbol) AS symbols,
        count(DISTINCT close) AS closes, symbols / nullif(count(symbol), 0) AS share
    FROM landing_ohlcv
    WHERE event_date IS NOT NULL
    GROUP BY event_date
)
SELECT event_date, 'equal' AS check_name, batches::DOUBLE AS observed, batches = 1 AS passed FROM days
UNION ALL SELECT event_date, 'greater_than', symbols, symbols > 5 FROM days
UNION ALL SELECT event_date, 'less_than', symbols, symbols < 5000 FROM days
UNION ALL SELECT event_date, 'between', closes, closes BETWEEN 10 AND 100000 FROM days
UNION ALL SELECT event_date, 'proportion', share, (share BETWEEN 0.4 AND 1) IS NOT FALSE FROM days
