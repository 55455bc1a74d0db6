WITH events AS (
    SELECT *, {{parsed_event_time}} AS ts, TIMESTAMPTZ '2026-06-01' AS checked_at
    FROM bronze_events
), segments AS (
    SELECT country, device_type, checked_at, count(*) AS row_count,
        count(*) FILTER (ts > checked_at) AS future_rows,
        max(ts) FILTER (ts <= checked_at) AS last_event_ts
    FROM events
    GROUP BY ALL
)
SELECT * EXCLUDE (checked_at), {{hours_since_last_event}} AS hours_since_last_event,
    CASE WHEN hours_since_last_event <= 24 THEN 'OK'
        WHEN hours_since_last_event <= 48 THEN 'WARNING' ELSE 'STALE' END AS status
FROM segments
