-- Every Bronze row with its parsed time ts and what cleaning does to it.
SELECT *,
    CASE WHEN row_number() OVER copies > 1 THEN 'duplicate'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN (event_type IN ('page_view', 'add_to_cart', 'order_created')) IS NOT TRUE
            THEN 'unknown_type'
        WHEN user_id IS NULL THEN 'no_user'
        ELSE 'kept' END AS outcome
FROM (SELECT *, {{parsed_event_time}} AS ts FROM bronze_events)
WINDOW copies AS (PARTITION BY event_id ORDER BY ts, event_type, user_id, session_id, product_id,
    order_id, device_type, country, amount, currency, ingested_at)
