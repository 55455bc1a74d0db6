WITH firsts AS (
    SELECT source, (event_type = 'order_created') IS TRUE AS is_order,
        epoch_us(ingested_at) - epoch_us(ts) AS delay,
        epoch_us(max(ingested_at) OVER copies) - epoch_us(ingested_at) AS resent_after
    FROM {{both_bronze_paths}}
    WHERE event_id IS NOT NULL AND ts IS NOT NULL
    WINDOW copies AS (PARTITION BY source, event_id)
    QUALIFY row_number() OVER (copies ORDER BY ingested_at, ts, is_order DESC) = 1
), events AS (
    SELECT *,
        unnest([60, 600, 3600, 21600, 86400, 259200, 604800, 2592000])::BIGINT AS horizon_seconds
    FROM firsts
)
SELECT source, horizon_seconds, count(*) AS events,
    count(*) FILTER (delay >= horizon_seconds * 1000000) AS late_events,
    count(*) FILTER (delay >= horizon_seconds * 1000000 AND is_order) AS late_orders,
    count(*) FILTER (resent_after >= horizon_seconds * 1000000) AS resent_events
FROM events
GROUP BY ALL
