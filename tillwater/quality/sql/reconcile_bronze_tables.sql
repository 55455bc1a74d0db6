WITH sides AS (
    SELECT event_id, source, count(*) AS copies, min(ingested_at) AS first_at,
        list_sort(list(DISTINCT (event_type, event_ts, user_id, session_id, product_id, order_id,
            device_type, country, amount, currency))) AS versions
    FROM {{both_bronze_paths}}
    WHERE event_id IS NOT NULL
    GROUP BY ALL
)
SELECT event_id,
    CASE WHEN stream.copies IS NULL THEN 'file_only' WHEN file.copies IS NULL THEN 'stream_only'
        WHEN file.versions IS NOT DISTINCT FROM stream.versions THEN 'equal'
        ELSE 'differs' END AS status,
    coalesce(file.copies, 0) AS file_rows, coalesce(stream.copies, 0) AS stream_rows,
    (epoch_us(file.first_at) - epoch_us(stream.first_at)) / 1e6 AS stream_lead_seconds
FROM (SELECT * FROM sides WHERE source = 'file') AS file
FULL JOIN (SELECT * FROM sides WHERE source = 'stream') AS stream USING (event_id)
