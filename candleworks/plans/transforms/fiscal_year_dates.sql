WITH years AS (SELECT unnest(range(year(min(event_date)) - 1, year(max(event_date)) + 2)) AS y FROM raw_ohlcv),
closings AS (
    SELECT y, make_date(y, 12, 31) + shift::INTEGER AS closing
    FROM years, range(-3, 4) AS s (shift)
    WHERE dayname(closing) = 'Saturday'
),
days AS (
    SELECT this.y, before.closing + 1 AS opening, this.closing,
        unnest(range(this.closing - before.closing))::INTEGER AS n
    FROM closings this JOIN closings before ON before.y = this.y - 1
)
SELECT opening + n AS date_day, (y - 1)::INTEGER AS fiscal_year_number,
    opening AS fiscal_year_start_date, closing AS fiscal_year_end_date,
    date_day - n % 7 AS week_start_date, week_start_date + 6 AS week_end_date, n // 7 + 1 AS fiscal_week_of_year
FROM days
WHERE year(date_day) IN (SELECT y FROM years)
