WITH layers AS (
    SELECT 'Bronze' AS layer, 'bronze_events' AS table_name, count(*) AS row_count,
        max({{parsed_event_time}}) AS last_event_ts
    FROM bronze_events
    UNION ALL
    SELECT 'Silver', 'silver_history', count(*), max(event_ts) FROM silver_history
), checks AS (
    SELECT *, unnest(['2026-06-01', '2026-06-10', '2026-06-20'])::TIMESTAMPTZ AS checked_at
    FROM layers
)
SELECT *, {{hours_since_last_event}} AS hours_since_last_event, {{table_status}} AS status
FROM checks
