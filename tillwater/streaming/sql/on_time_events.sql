SELECT * FROM silver_history
WHERE event_ts <= ingested_at AND event_ts > ingested_at - INTERVAL 24 HOUR
