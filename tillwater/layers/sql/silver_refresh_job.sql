SELECT event_id, event_type, ts AS event_ts, user_id, session_id, product_id, order_id,
    device_type, country, amount, currency
FROM {{cleaning_outcomes}}
WHERE outcome = 'kept'
