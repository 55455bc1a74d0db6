SELECT * EXCLUDE (ts) REPLACE (ts AS event_ts)
FROM {{both_bronze_paths}}
WHERE event_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL
    AND event_type IN ('page_view', 'add_to_cart', 'order_created')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, source, ts, event_type,
    user_id, session_id, product_id, order_id, device_type, country, amount, currency) = 1
