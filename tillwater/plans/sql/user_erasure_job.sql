WITH stored AS (
    SELECT *, coalesce(user_id, '') IN ('', 'u_guest') AS is_anonymous
    FROM (
        SELECT 'bronze_events' AS table_name, * EXCLUDE (event_ts) FROM bronze_events
        UNION ALL SELECT 'bronze_stream_events', * EXCLUDE (event_ts) FROM bronze_stream_events
        UNION ALL SELECT 'silver_history', * EXCLUDE (event_ts) FROM silver_history
    )
), owned AS (
    SELECT *, NOT is_anonymous
        AND max(ingested_at) OVER (PARTITION BY user_id) < TIMESTAMPTZ '2026-05-11' AS own
    FROM stored
), judged AS (
    SELECT *, is_anonymous AND coalesce(session_id, '') != ''
        AND bool_or(own) OVER (PARTITION BY session_id) AS linked
    FROM owned
)
SELECT table_name, ingested_at::DATE AS ingest_date,
    count(*) FILTER (own) AS own_rows, count(*) FILTER (linked) AS linked_rows,
    count(*) FILTER (NOT (own OR linked)) AS rows_left,
    count(DISTINCT user_id) FILTER (NOT (own OR linked)) AS users_left,
    coalesce(sum(amount) FILTER (NOT (own OR linked)), 0) AS amount_left
FROM judged
GROUP BY ALL
