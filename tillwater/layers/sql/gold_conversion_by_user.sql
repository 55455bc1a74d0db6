SELECT user_id,
    count(DISTINCT event_id) FILTER (event_type = 'page_view') AS nb_page_views,
    count(DISTINCT event_id) FILTER (event_type = 'add_to_cart') AS nb_add_to_cart,
    count(DISTINCT event_id) FILTER (event_type = 'order_created') AS nb_orders,
    nb_orders > 0 AS a_converti
FROM silver_history
GROUP BY user_id
