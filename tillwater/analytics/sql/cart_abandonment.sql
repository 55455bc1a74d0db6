WITH touched AS (
    SELECT *, max(event_ts) FILTER (event_type = 'order_created') OVER pair AS last_order,
        max(event_ts) FILTER (event_type = 'add_to_cart') OVER pair AS last_cart,
        event_type = 'add_to_cart' AND (last_order >= event_ts) IS NOT TRUE AS is_open
    FROM silver_history
    WHERE product_id IS NOT NULL
    WINDOW pair AS (PARTITION BY user_id, product_id)
)
SELECT user_id, product_id, count(*) FILTER (is_open) AS open_carts,
    min(event_ts) FILTER (is_open) AS first_carted_at,
    max(event_ts) FILTER (is_open) AS last_carted_at,
    count(*) FILTER (event_type = 'page_view' AND event_ts > last_cart) AS views_since,
    bool_or(event_type = 'order_created') AS ordered_before
FROM touched
GROUP BY user_id, product_id
HAVING last_carted_at <= '2026-05-03'
