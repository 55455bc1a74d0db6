WITH events AS (
    SELECT *, false AS is_new FROM silver_history
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM {{silver_incremental_merge}}
)
SELECT event_ts::DATE AS event_date, country,
    count(*) FILTER (NOT is_new) AS old_orders, count(*) FILTER (is_new) AS new_orders,
    coalesce(sum(amount::TEXT::DECIMAL(28, 9)) FILTER (NOT is_new), 0)::DOUBLE AS old_revenue,
    coalesce(sum(amount::TEXT::DECIMAL(28, 9)) FILTER (is_new), 0)::DOUBLE AS new_revenue
FROM events
WHERE event_type = 'order_created'
GROUP BY ALL
HAVING old_orders != new_orders OR old_revenue != new_revenue
