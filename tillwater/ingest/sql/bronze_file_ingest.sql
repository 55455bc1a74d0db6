WITH objects AS (SELECT doc, ingest_date FROM {{landed_objects}} WHERE NOT is_blank)
SELECT * FROM {{event_fields}}
