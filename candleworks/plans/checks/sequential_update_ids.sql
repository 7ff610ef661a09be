SELECT update_id, lag(update_id) OVER (ORDER BY update_id) AS previous_update_id
FROM hourly_updates
QUALIFY update_id - previous_update_id <> 1
