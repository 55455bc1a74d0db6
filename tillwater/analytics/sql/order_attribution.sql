SELECT o.event_id, o.user_id, o.product_id, o.amount, count(v.event_id) AS touches,
    last(v.event_id ORDER BY v.event_ts, v.event_id) AS view_event_id,
    last(v.device_type ORDER BY v.event_ts, v.event_id) AS view_device_type,
    (epoch_us(o.event_ts) - epoch_us(max(v.event_ts))) / 1e6 AS seconds_since_view
FROM (SELECT * FROM silver_history WHERE event_type = 'order_created') AS o
LEFT JOIN (SELECT * FROM silver_history WHERE event_type = 'page_view') AS v
    ON v.user_id = o.user_id AND v.product_id = o.product_id
    AND v.event_ts BETWEEN o.event_ts - INTERVAL 168 HOUR AND o.event_ts
GROUP BY o.event_id, o.user_id, o.product_id, o.amount, o.event_ts
