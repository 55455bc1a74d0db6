SELECT * EXCLUDE (ingested_at, source, ts) REPLACE (ts AS event_ts)
FROM {{both_bronze_paths}}
WHERE source = 'stream' AND event_id IS NOT NULL
    AND ts <= ingested_at AND ts > ingested_at - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY event_id, ts ORDER BY ingested_at, event_type, user_id,
    session_id, product_id, order_id, device_type, country, amount, currency) = 1
