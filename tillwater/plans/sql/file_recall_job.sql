WITH recalled AS (
    SELECT file_name FROM landing_lines GROUP BY file_name
    HAVING min(landed_at) >= TIMESTAMPTZ '2026-06-05 12:00:00'
        AND min(landed_at) < TIMESTAMPTZ '2026-06-07 12:00:00'
), earlier AS (
    WITH bronze_events AS {{landed_events}}
    SELECT * FROM {{silver_refresh_job}}
), later AS (
    WITH bronze_events AS (SELECT * FROM {{landed_events}} ANTI JOIN recalled USING (file_name))
    SELECT * FROM {{silver_refresh_job}}
)
SELECT *, 'unchanged' AS change FROM (FROM later INTERSECT FROM earlier)
UNION ALL
SELECT changed.*, if(earlier.user_id IS NULL, 'surfaced', 'replaced')
FROM (FROM later EXCEPT FROM earlier) changed
LEFT JOIN earlier ON changed.event_id IS NOT DISTINCT FROM earlier.event_id
UNION ALL
SELECT *, 'removed'
FROM earlier ANTI JOIN later ON earlier.event_id IS NOT DISTINCT FROM later.event_id
