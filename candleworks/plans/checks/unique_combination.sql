SELECT symbol, event_date, count(*) AS row_count FROM landing_ohlcv GROUP BY ALL HAVING row_count > 1
