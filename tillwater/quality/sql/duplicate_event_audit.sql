SELECT event_id, count(*) AS copies,
    count(DISTINCT (event_type, event_ts, user_id, session_id, product_id, order_id, device_type,
        country, amount, currency)) AS versions,
    concat_ws(',',
        if(count(DISTINCT [event_type]) > 1, 'event_type', NULL),
        if(count(DISTINCT [event_ts]) > 1, 'event_ts', NULL),
        if(count(DISTINCT [user_id]) > 1, 'user_id', NULL),
        if(count(DISTINCT [session_id]) > 1, 'session_id', NULL),
        if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
        if(count(DISTINCT [order_id]) > 1, 'order_id', NULL),
        if(count(DISTINCT [device_type]) > 1, 'device_type', NULL),
        if(count(DISTINCT [country]) > 1, 'country', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [currency]) > 1, 'currency', NULL)
    ) AS differing_fields,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bronze_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING copies > 1
