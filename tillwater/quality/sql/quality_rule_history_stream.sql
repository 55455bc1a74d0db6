WITH bronze_events AS (SELECT * FROM bronze_stream_events)
SELECT ingested_at::DATE AS ingest_date, rule, count(*) FILTER (ok) AS passed,
    count(*) FILTER (NOT ok) AS failed, failed / count(*) AS fail_rate
FROM {{rule_results}}
GROUP BY ingest_date, rule
