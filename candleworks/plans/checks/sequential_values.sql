SELECT symbol, event_date, lag(event_date) OVER (PARTITION BY symbol ORDER BY event_date) AS previous_event_date
FROM {{current_candles}}
QUALIFY event_date - previous_event_date <> 1
