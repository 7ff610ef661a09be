WITH steps AS (
    SELECT *, lag(volume) OVER updates AS previous_volume, lag(low) OVER updates AS previous_low
    FROM (SELECT DISTINCT * FROM hourly_updates)
    WHERE symbol IS NOT NULL AND open_time IS NOT NULL AND event_ms IS NOT NULL
    WINDOW updates AS (PARTITION BY symbol, open_time ORDER BY event_ms, update_id)
)
SELECT update_id, 'volume_increasing' AS check_name, symbol, open_time, volume AS value,
    previous_volume AS previous_value
FROM steps WHERE volume < previous_volume
UNION ALL
SELECT update_id, 'low_decreasing', symbol, open_time, low, previous_low
FROM steps WHERE low > previous_low
