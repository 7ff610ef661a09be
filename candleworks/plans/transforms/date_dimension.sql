WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(event_date)), 1, 1), make_date(year(max(event_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS d
    FROM raw_ohlcv
),
anchors AS (
    SELECT d, (d - INTERVAL 1 YEAR)::DATE AS year_ago, date_trunc('week', d + 1)::DATE - 1 AS sunday,
        date_trunc('week', d)::DATE AS monday
    FROM days
)
SELECT d AS date_day, d - 1 AS prior_date_day, d + 1 AS next_date_day,
    year_ago AS prior_year_date_day, d - 364 AS prior_year_over_year_date_day,
    (d - sunday + 1)::INTEGER AS day_of_week, (d - monday + 1)::INTEGER AS day_of_week_iso,
    dayname(d) AS day_of_week_name, strftime(d, '%a') AS day_of_week_name_short,
    day(d)::INTEGER AS day_of_month, dayofyear(d)::INTEGER AS day_of_year,
    sunday AS week_start_date, sunday + 6 AS week_end_date,
    sunday - 364 AS prior_year_week_start_date, sunday - 358 AS prior_year_week_end_date,
    week(d)::INTEGER AS week_of_year,
    monday AS iso_week_start_date, monday + 6 AS iso_week_end_date,
    monday - 364 AS prior_year_iso_week_start_date, monday - 358 AS prior_year_iso_week_end_date,
    week(d)::INTEGER AS iso_week_of_year,
    week(d - 364)::INTEGER AS prior_year_week_of_year, week(d - 364)::INTEGER AS prior_year_iso_week_of_year,
    month(d)::INTEGER AS month_of_year, monthname(d) AS month_name, strftime(d, '%b') AS month_name_short,
    date_trunc('month', d)::DATE AS month_start_date, last_day(d) AS month_end_date,
    date_trunc('month', year_ago)::DATE AS prior_year_month_start_date,
    last_day(year_ago) AS prior_year_month_end_date,
    quarter(d)::INTEGER AS quarter_of_year, date_trunc('quarter', d)::DATE AS quarter_start_date,
    last_day(make_date(year(d), 3 * quarter(d), 1)) AS quarter_end_date,
    year(d)::INTEGER AS year_number, make_date(year(d), 1, 1) AS year_start_date,
    make_date(year(d), 12, 31) AS year_end_date
FROM anchors
