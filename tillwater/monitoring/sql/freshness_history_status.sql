WITH checks AS (
    SELECT DISTINCT table_name, checked_at, layer, row_count,
        {{hours_since_last_event}} AS hours_since_last_event, {{table_status}} AS status
    FROM freshness_checks
)
SELECT *, lag(status) OVER history AS previous_status,
    row_count - lag(row_count) OVER history AS rows_added
FROM checks
WINDOW history AS (PARTITION BY table_name ORDER BY checked_at)
