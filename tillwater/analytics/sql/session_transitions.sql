SELECT device_type, event_type AS from_type, next_type AS to_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY device_type, event_type) AS probability,
    median(epoch_us(next_ts) - epoch_us(event_ts)) / 1e6 AS median_seconds
FROM {{session_steps}}
GROUP BY device_type, event_type, next_type
