SELECT *
FROM hourly_updates
QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY event_ms DESC, update_id DESC) = 1
