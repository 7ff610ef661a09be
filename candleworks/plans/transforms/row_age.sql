SELECT symbol, event_date, batch_id,
    (DATE '2025-03-18' - event_date)::INTEGER AS age_days,
    ((DATE '2025-03-17' - date_trunc('week', event_date)::DATE) // 7)::INTEGER AS age_weeks,
    ((2025 - year(event_date)) * 12 + 3 - month(event_date))::INTEGER AS age_months,
    ((2025 - year(event_date)) * 4 + 1 - quarter(event_date))::INTEGER AS age_quarters,
    (2025 - year(event_date))::INTEGER AS age_years,
    date_sub('hour', date_trunc('hour', loaded_at), TIMESTAMP '2025-03-18 06:00:00') AS hours_since_load
FROM raw_ohlcv
