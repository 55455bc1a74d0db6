SELECT * FROM {{gold_conversion_by_user}}
JOIN (
    SELECT user_id, min(event_ts) FILTER (event_type = 'order_created') AS first_order_at,
        max(event_ts) AS last_seen_at
    FROM silver_history
    GROUP BY user_id
) USING (user_id)
