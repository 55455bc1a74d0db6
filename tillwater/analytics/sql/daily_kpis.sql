WITH days AS (
    SELECT event_ts::DATE AS event_date, country,
        count(*) FILTER (event_type = 'page_view') AS views,
        count(*) FILTER (event_type = 'add_to_cart') AS carts,
        count(*) FILTER (event_type = 'order_created') AS orders,
        count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (event_type = 'order_created') AS buyers,
        100 * buyers / users AS conversion_pct,
        coalesce(sum(amount) FILTER (event_type = 'order_created'), 0) AS revenue,
        avg(amount) FILTER (event_type = 'order_created') AS avg_basket
    FROM silver_history
    GROUP BY event_date, country
)
SELECT *, sum(revenue) OVER (PARTITION BY country ORDER BY event_date) AS revenue_to_date
FROM days
