WITH products AS (
    SELECT product_id,
        count(*) FILTER (event_type = 'page_view') AS views,
        count(*) FILTER (event_type = 'add_to_cart') AS carts,
        count(*) FILTER (event_type = 'order_created') AS orders,
        count(DISTINCT user_id) FILTER (event_type = 'order_created') AS buyers,
        carts / nullif(views, 0) AS cart_rate, orders / nullif(carts, 0) AS order_rate,
        coalesce(sum(amount::TEXT::DECIMAL(28, 9))
            FILTER (event_type = 'order_created' AND amount > 0), 0)::DOUBLE AS revenue
    FROM silver_history
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT *, row_number() OVER best_first AS position,
    sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM products
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
