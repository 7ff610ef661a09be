SELECT symbol, event_date, batch_id,
    year(event_date)::INTEGER AS year_number, quarter(event_date)::INTEGER AS quarter_of_year,
    month(event_date)::INTEGER AS month_of_year, day(event_date)::INTEGER AS day_of_month,
    dayofyear(event_date)::INTEGER AS day_of_year,
    (dayofweek(event_date) + 1)::INTEGER AS day_of_week, isodow(event_date)::INTEGER AS day_of_week_iso,
    dayname(event_date) AS day_name, strftime(event_date, '%a') AS day_name_short,
    monthname(event_date) AS month_name, strftime(event_date, '%b') AS month_name_short
FROM landing_ohlcv
