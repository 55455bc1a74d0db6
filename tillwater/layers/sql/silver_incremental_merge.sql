WITH stored AS (SELECT * EXCLUDE (ingested_at) FROM silver_history),
changed AS (
    SELECT * FROM {{silver_refresh_job}} WHERE event_id IS NOT NULL
    EXCEPT
    SELECT * FROM stored
)
SELECT *, if(event_id IN (SELECT event_id FROM stored), 'updated', 'inserted') AS change
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (event_id)
