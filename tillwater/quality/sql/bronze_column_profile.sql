WITH cells AS (
    SELECT ingested_at::DATE AS ingest_date, field, value,
        count(value) OVER (PARTITION BY ingested_at::DATE, field, value) AS frequency
    FROM bronze_events
    UNPIVOT INCLUDE NULLS (value FOR field IN (event_id, event_type, event_ts, user_id,
        session_id, product_id, order_id, device_type, country, currency))
)
SELECT ingest_date, field, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM cells
GROUP BY ALL
