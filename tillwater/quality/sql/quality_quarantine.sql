SELECT *, 'non_null_event_id' AS failed_rules FROM bronze_events WHERE event_id IS NULL
UNION ALL
SELECT * EXCLUDE (ts, results, failures), array_to_string(failures, ',')
FROM {{judged_arrivals}}
WHERE failures != []
