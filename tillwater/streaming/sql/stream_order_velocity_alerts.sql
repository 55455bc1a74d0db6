SELECT event_id, user_id, event_ts, count(*) OVER recent AS recent_orders,
    coalesce(sum(amount) OVER recent, 0) AS recent_amount
FROM {{on_time_events}}
WHERE event_type = 'order_created'
WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_us(event_ts)
    RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW)
QUALIFY recent_orders >= 3
