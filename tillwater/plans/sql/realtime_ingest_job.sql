WITH objects AS (SELECT doc, ingest_date FROM {{decoded_records}} WHERE doc IS NOT NULL)
SELECT * FROM {{event_fields}}
