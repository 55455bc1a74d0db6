SELECT ingested_at::DATE AS ingest_date, outcome, count(*) AS row_count, sum(amount) AS amount_sum
FROM {{cleaning_outcomes}}
GROUP BY ALL
