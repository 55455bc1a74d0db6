WITH orders AS (
    SELECT event_id, product_id, amount, amount::TEXT::DECIMAL(28, 9) AS exact,
        median(exact) OVER (PARTITION BY product_id) AS usual,
        count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM silver_history
    WHERE event_type = 'order_created' AND product_id IS NOT NULL AND amount > 0
)
SELECT event_id, product_id, amount, usual::DOUBLE AS median_amount, product_orders,
    amount / usual::DOUBLE AS ratio
FROM orders
WHERE product_orders >= 5 AND (exact > 5 * usual OR 5 * exact < usual)
