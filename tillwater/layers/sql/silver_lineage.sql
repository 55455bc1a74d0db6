WITH bronze_events AS {{landed_events}},
copies AS (
    SELECT *, (event_type, ts, user_id, session_id, product_id, order_id, device_type, country,
        amount, currency) AS version
    FROM {{cleaning_outcomes}}
), compared AS (
    SELECT copies.*, copies.version IS NOT DISTINCT FROM kept.version AS matches
    FROM copies JOIN copies kept
        ON copies.event_id IS NOT DISTINCT FROM kept.event_id AND kept.outcome = 'kept'
)
SELECT event_id, file_name, line_no, landed_at, count(*) OVER event AS copies,
    count(*) FILTER (matches) OVER event AS matching_copies,
    count(DISTINCT file_name) OVER event AS files
FROM compared
WINDOW event AS (PARTITION BY event_id)
QUALIFY row_number() OVER (event ORDER BY matches DESC, landed_at, file_name, line_no) = 1
