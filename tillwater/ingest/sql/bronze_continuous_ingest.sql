SELECT ingest_date, event_type, count(*) AS row_count, count(DISTINCT event_id) AS event_ids
FROM {{bronze_file_ingest}}
GROUP BY ALL
