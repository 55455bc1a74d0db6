WITH bronze_events AS (SELECT *, ingest_date AS ingested_at FROM {{realtime_ingest_job}}),
silver_history AS {{silver_refresh_job}},
layers AS (
    SELECT 'Bronze' AS layer, count(*) AS row_count, max({{parsed_event_time}}) AS last_event_ts
    FROM bronze_events
    UNION ALL
    SELECT 'Silver', count(*), max(event_ts) FROM silver_history
), measured AS (
    SELECT *, TIMESTAMPTZ '2026-06-16 12:00:00' AS checked_at, {{hours_since_last_event}} AS hours
    FROM layers
)
SELECT *, NULL::TEXT AS status FROM {{gold_refresh_job}}
UNION ALL SELECT 'rows', lower(layer), row_count, NULL FROM measured
UNION ALL SELECT 'rows', 'skipped', count(*), NULL FROM {{decoded_records}} WHERE doc IS NULL
UNION ALL
SELECT 'freshness', layer, hours,
    CASE WHEN hours <= 24 THEN 'OK' WHEN hours <= 48 THEN 'WARNING' ELSE 'STALE' END
FROM measured
