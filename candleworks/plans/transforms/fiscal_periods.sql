WITH years AS (SELECT unnest(range(year(min(event_date)) - 1, year(max(event_date)) + 2)) AS y FROM raw_ohlcv),
closings AS (
    SELECT y, make_date(y, 1, 31) + shift::INTEGER AS closing
    FROM years, range(-3, 4) AS s (shift)
    WHERE dayname(closing) = 'Saturday'
),
days AS (
    SELECT this.y, before.closing + 1 AS opening, unnest(range(this.closing - before.closing))::INTEGER AS n
    FROM closings this JOIN closings before ON before.y = this.y - 1
),
periods AS (
    SELECT q::INTEGER AS q, p, 13 * q::INTEGER + weeks AS weeks_before
    FROM range(4) AS quarters (q), (VALUES (1, 0), (2, 4), (3, 9)) AS parts (p, weeks)
)
SELECT opening + n AS date_day, (y - 1)::INTEGER AS fiscal_year_number,
    date_day - n % 7 AS week_start_date, week_start_date + 6 AS week_end_date, n // 7 + 1 AS fiscal_week_of_year,
    fiscal_week_of_year - weeks_before AS fiscal_week_of_period, 3 * q + p AS fiscal_period_number,
    q + 1 AS fiscal_quarter_number, p AS fiscal_period_of_quarter
FROM days
ASOF JOIN periods ON n // 7 >= weeks_before
