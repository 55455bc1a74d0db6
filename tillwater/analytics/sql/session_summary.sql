SELECT user_id, session_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    first(device_type ORDER BY event_ts, event_id) AS device_type,
    first(country ORDER BY event_ts, event_id) AS country,
    first(product_id ORDER BY event_ts, event_id) AS entry_product_id,
    last(product_id ORDER BY event_ts, event_id) AS exit_product_id,
    count(*) FILTER (event_type = 'page_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS carts,
    count(*) FILTER (event_type = 'order_created') AS orders,
    count(DISTINCT product_id) AS products,
    coalesce(sum(amount) FILTER (event_type = 'order_created'), 0) AS revenue,
    count(*) = 1 AS bounced
FROM silver_history
WHERE session_id IS NOT NULL
GROUP BY user_id, session_id
