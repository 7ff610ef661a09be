SELECT update_id, epoch_ms(event_ms) AS event_time,
    timezone('America/Los_Angeles', timezone('UTC', event_time)) AS local_time,
    (event_time + INTERVAL 12 HOUR)::DATE::TIMESTAMP AS nearest_midnight,
    floor(epoch(received_at))::BIGINT AS received_epoch
FROM hourly_updates
