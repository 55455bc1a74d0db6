WITH orders AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_ts, event_id) AS place
    FROM silver_history
    WHERE event_type = 'order_created' AND order_id IS NOT NULL
)
SELECT order_id, count(*) AS events, count(DISTINCT user_id) AS users,
    arg_min(event_id, place) AS first_event_id,
    CASE WHEN users > 1 THEN 'shared' WHEN count(DISTINCT [amount]) = 1 THEN 'resubmitted'
        ELSE 'changed' END AS kind,
    coalesce(sum(amount) FILTER (place > 1), 0) AS extra_amount
FROM orders
GROUP BY order_id
HAVING count(*) > 1
