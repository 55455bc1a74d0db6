WITH bronze_events AS (SELECT *, ingest_date AS ingested_at FROM {{bronze_file_ingest}}),
silver_history AS {{silver_refresh_job}},
layers AS (
    SELECT 'Bronze' AS layer, count(*) AS row_count, max({{parsed_event_time}}) AS last_event_ts
    FROM bronze_events
    UNION ALL
    SELECT 'Silver', count(*), max(event_ts) FROM silver_history
), measured AS (
    SELECT *, TIMESTAMPTZ '2026-06-15' AS checked_at FROM layers
)
SELECT * FROM {{gold_refresh_job}}
UNION ALL SELECT 'rows', lower(layer), row_count FROM measured
UNION ALL SELECT 'freshness', layer, {{hours_since_last_event}} FROM measured
