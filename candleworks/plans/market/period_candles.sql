WITH candles AS {{current_candles}},
years AS (SELECT unnest(range(year(min(event_date)) - 1, year(max(event_date)) + 1)) AS y FROM candles),
fiscal_starts AS (
    SELECT make_date(y, 1, 31) + (shift + 1 + 7 * weeks)::INTEGER AS period_start
    FROM years, range(-3, 4) AS s (shift), unnest([0, 4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48]) AS w (weeks)
    WHERE dayname(make_date(y, 1, 31) + shift::INTEGER) = 'Saturday'
),
assigned AS (
    SELECT *, 'week' AS grain, date_trunc('week', event_date)::DATE AS period_start FROM candles
    UNION ALL
    SELECT *, 'month', date_trunc('month', event_date)::DATE FROM candles
    UNION ALL
    SELECT c.*, 'fiscal_period', period_start FROM candles c ASOF JOIN fiscal_starts ON event_date >= period_start
)
SELECT symbol, grain, period_start, count(*) AS days,
    first(open ORDER BY event_date) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY event_date) AS close, sum(volume) AS volume,
    sum(number_of_trades)::BIGINT AS number_of_trades
FROM assigned
GROUP BY symbol, grain, period_start
