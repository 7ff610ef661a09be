WITH spans AS (SELECT symbol, min(event_date) AS a, max(event_date) AS b FROM raw_ohlcv GROUP BY symbol)
SELECT symbol, 'day' AS datepart, a + unnest(range(b - a))::INTEGER AS spine_date FROM spans
UNION ALL
SELECT symbol, 'week', a + unnest(range(0, date_trunc('week', b)::DATE - date_trunc('week', a)::DATE, 7))::INTEGER
FROM spans
UNION ALL
SELECT symbol, 'month', (a + to_months(unnest(range(date_diff('month', a, b)))::INTEGER))::DATE FROM spans
