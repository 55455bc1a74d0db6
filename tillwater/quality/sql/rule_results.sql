-- One row for each time that a rule judges a row.
SELECT ingested_at, 'non_null_event_id' AS rule, event_id IS NOT NULL AS ok FROM bronze_events
UNION ALL
SELECT ingested_at, unnest(results, recursive := true) FROM {{judged_arrivals}}
