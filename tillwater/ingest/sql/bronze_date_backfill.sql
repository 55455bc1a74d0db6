SELECT ingest_date, count(*) AS row_count, count(DISTINCT event_id) AS event_ids,
    sum(amount) AS amount_sum
FROM (
    SELECT ingested_at::DATE AS ingest_date, event_id, amount FROM bronze_events
    WHERE ingested_at::DATE NOT BETWEEN '2026-06-01' AND '2026-06-14'
    UNION ALL
    SELECT ingest_date, event_id, amount FROM {{bronze_file_ingest}}
    WHERE ingest_date BETWEEN '2026-06-01' AND '2026-06-14'
)
GROUP BY ALL
