SELECT symbol, event_date, batch_id,
    event_date - 1 AS previous_day, event_date + 1 AS next_day,
    event_date - 30 AS days_ago_30, event_date + 7 AS days_away_7,
    CASE event_date
        WHEN DATE '2025-03-09' THEN 'yesterday'
        WHEN DATE '2025-03-10' THEN 'today'
        WHEN DATE '2025-03-11' THEN 'tomorrow'
    END AS day_label
FROM landing_ohlcv
