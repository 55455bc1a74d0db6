-- Each event of a session with the type, product and time of the next.
SELECT *, lead(event_type) OVER visit AS next_type, lead(product_id) OVER visit AS next_product,
    lead(event_ts) OVER visit AS next_ts
FROM silver_history
WHERE session_id IS NOT NULL
WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY event_ts, event_id)
