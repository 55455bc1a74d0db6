-- The figures of a first run, which reads all files together.
WITH bronze_events AS (SELECT *, now() AS ingested_at FROM {{bronze_file_ingest}}),
silver_history AS {{quality_silver_stream}},
metrics AS {{quality_rule_metrics}}
SELECT * FROM {{gold_refresh_job}}
UNION ALL SELECT 'rows', 'bronze', count(event_id) FROM bronze_events
UNION ALL SELECT 'rows', 'silver', count(*) FROM silver_history
UNION ALL SELECT 'passed', rule, passed FROM metrics
UNION ALL SELECT 'failed', rule, failed FROM metrics
