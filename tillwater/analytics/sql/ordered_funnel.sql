WITH viewed AS (
    SELECT *, min(event_ts) FILTER (event_type = 'page_view') OVER (PARTITION BY user_id)
        AS viewed_at
    FROM silver_history
), carted AS (
    SELECT *, min(event_ts) FILTER (event_type = 'add_to_cart' AND event_ts >= viewed_at)
        OVER (PARTITION BY user_id) AS carted_at
    FROM viewed
)
SELECT user_id, viewed_at, carted_at,
    min(event_ts) FILTER (event_type = 'order_created' AND event_ts >= carted_at) AS ordered_at,
    list_count([viewed_at, carted_at, ordered_at])::INT AS stage,
    (epoch_us(ordered_at) - epoch_us(viewed_at)) / 1e6 AS seconds_to_order
FROM carted
GROUP BY user_id, viewed_at, carted_at
