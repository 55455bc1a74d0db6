WITH objects AS (SELECT doc, ingest_date FROM {{decoded_records}}),
paid AS (
    SELECT DISTINCT event_id, {{parsed_event_time}} AS ts, country, amount
    FROM {{event_fields}}
    WHERE event_id IS NOT NULL AND event_type = 'order_created' AND amount > 0
)
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, country, count(*) AS orders,
    sum(amount) AS revenue
FROM paid
WHERE ts IS NOT NULL
GROUP BY ALL
