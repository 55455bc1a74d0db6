WITH objects AS (
    SELECT doc,
        if(landed_at >= '2026-06-08', doc ->> 'channel', NULL) AS channel,
        if(landed_at >= '2026-06-08', try_cast((doc -> 'discount')::TEXT AS DOUBLE), NULL)
            AS discount,
        ingest_date
    FROM {{landed_objects}}
    WHERE NOT is_blank
)
SELECT * FROM {{event_fields}}
