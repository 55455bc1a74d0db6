-- The first arrival of each event, with its parsed time ts and whether it passes each rule.
SELECT *, [
    {rule: 'valid_event_type',
        ok: (event_type IN ('page_view', 'add_to_cart', 'order_created')) IS TRUE},
    {rule: 'valid_device_type', ok: (device_type IN ('mobile', 'desktop', 'tablet')) IS TRUE},
    {rule: 'non_null_user_id', ok: user_id IS NOT NULL},
    {rule: 'non_null_timestamp', ok: ts IS NOT NULL},
    {rule: 'order_has_amount', ok: (amount IS NOT NULL OR event_type != 'order_created') IS TRUE},
    {rule: 'positive_amount', ok: (amount > 0) IS NOT FALSE}
] AS results, [result.rule FOR result IN results IF NOT result.ok] AS failures
FROM (SELECT *, {{parsed_event_time}} AS ts FROM bronze_events WHERE event_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts, event_type, user_id,
    session_id, product_id, order_id, device_type, country, amount, currency, event_ts) = 1
