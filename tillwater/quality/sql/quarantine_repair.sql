WITH respelled AS (
    SELECT *, lower(trim(event_type, ' ')) AS new_type, lower(trim(device_type, ' ')) AS new_device,
        CASE WHEN regexp_full_match(event_ts, '\d{13}')
                THEN epoch_ms(try_cast(event_ts AS BIGINT))
            WHEN regexp_full_match(event_ts, '\d\d/\d\d/\d{4} \d\d:\d\d')
                THEN try_strptime(event_ts, '%d/%m/%Y %H:%M')
        END::TIMESTAMPTZ AS other_ts
    FROM {{judged_arrivals}}
    WHERE failures != []
)
SELECT event_id, new_type AS event_type, coalesce(ts, other_ts) AS event_ts, user_id, session_id,
    product_id, order_id, new_device AS device_type, country, amount, currency,
    concat_ws(',',
        if(new_type != respelled.event_type, 'event_type', NULL),
        if(ts IS NULL, 'event_ts', NULL),
        if(new_device != respelled.device_type, 'device_type', NULL)
    ) AS repaired_fields
FROM respelled
WHERE new_type IN ('page_view', 'add_to_cart', 'order_created')
    AND new_device IN ('mobile', 'desktop', 'tablet')
    AND user_id IS NOT NULL AND coalesce(ts, other_ts) IS NOT NULL
    AND (amount > 0 OR amount IS NULL AND new_type != 'order_created')
