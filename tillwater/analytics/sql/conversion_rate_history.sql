WITH days AS (SELECT DISTINCT ingested_at::DATE AS ingest_date FROM silver_history)
SELECT ingest_date, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (event_type = 'order_created') AS converted_users,
    (20000 * converted_users + users) // (2 * users) / 100 AS rate_rounded
FROM days JOIN silver_history ON ingested_at::DATE <= ingest_date
GROUP BY ingest_date
