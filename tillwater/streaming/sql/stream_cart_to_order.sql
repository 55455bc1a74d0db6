SELECT c.event_id AS cart_event_id, c.user_id, c.product_id, c.event_ts AS carted_at,
    o.event_id AS order_event_id, o.event_ts AS ordered_at, o.amount
FROM (SELECT * FROM {{on_time_events}} WHERE event_type = 'add_to_cart') AS c
LEFT JOIN (SELECT * FROM {{on_time_events}} WHERE event_type = 'order_created') AS o
    ON o.user_id = c.user_id AND o.session_id = c.session_id AND o.product_id = c.product_id
    AND o.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY o.event_ts, o.event_id) = 1
