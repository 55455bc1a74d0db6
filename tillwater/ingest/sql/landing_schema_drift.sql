WITH uses AS (
    SELECT ingest_date, field, json_type, count(*) AS line_count
    FROM {{landed_field_types}}
    GROUP BY ALL
), days AS (
    SELECT ingest_date, count(doc) AS objects FROM {{landed_objects}} GROUP BY ALL
)
SELECT uses.*, line_count / objects AS share,
    field IN ('event_id', 'event_type', 'event_ts', 'user_id', 'session_id', 'product_id',
        'order_id', 'device_type', 'country', 'amount', 'currency') AS declared,
    min(ingest_date) OVER (PARTITION BY field, json_type) AS first_seen
FROM uses JOIN days USING (ingest_date)
