WITH periods (period_name, period_start, days) AS (
    VALUES ('four_weeks_ago', DATE '2024-12-30', 7), ('last_week', DATE '2025-01-20', 7),
        ('next_week', DATE '2025-02-03', 7), ('three_months_ago', DATE '2024-10-01', 31),
        ('last_month', DATE '2024-12-01', 31), ('next_month', DATE '2025-02-01', 28)
)
SELECT period_name, symbol, event_date, period_start,
    month(period_start)::INTEGER AS month_number, strftime(period_start, '%b') AS month_name
FROM {{current_candles}}
JOIN periods ON event_date >= period_start AND event_date < period_start + days
