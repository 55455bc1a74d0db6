SELECT currency, grouping(week_start, country, device_type)::INT AS rolled_up,
    week_start, country, device_type, count(*) AS orders, count(DISTINCT user_id) AS buyers,
    sum(amount) AS revenue, avg(amount) AS avg_basket
FROM (SELECT *, date_trunc('week', event_ts)::DATE AS week_start FROM silver_history)
WHERE event_type = 'order_created'
GROUP BY currency, CUBE (week_start, country, device_type)
