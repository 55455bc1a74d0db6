WITH checks AS (
    SELECT *, count(*) FILTER (status != 'STALE') OVER history AS episode,
        lead(checked_at) OVER history AS next_check
    FROM {{freshness_history_status}}
    WINDOW history AS (PARTITION BY table_name ORDER BY checked_at)
)
SELECT table_name, min(checked_at) AS started_at, max(checked_at) AS last_stale_at,
    count(*) AS checks, max(hours_since_last_event) AS worst_hours,
    last(next_check ORDER BY checked_at) AS recovered_at
FROM checks
WHERE status = 'STALE'
GROUP BY table_name, episode
