SELECT symbol, event_date, batch_id,
    date_trunc('week', event_date + 1)::DATE - 1 AS week_start, week_start + 6 AS week_end,
    week(event_date)::INTEGER AS week_of_year,
    date_trunc('week', event_date)::DATE AS iso_week_start, iso_week_start + 6 AS iso_week_end,
    week_of_year AS iso_week_of_year
FROM landing_ohlcv
