SELECT * FROM {{latest_versions}} WHERE symbol IS NOT NULL AND event_date IS NOT NULL
