SELECT correlation_id, ts, status, received_at, CAST(trunc((epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM status_events WHERE ts IS NOT NULL AND received_at IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 3600000000
