WITH flagged AS (
    SELECT *, [country, device_type] IS DISTINCT FROM lag([country, device_type])
        OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS is_start
    FROM silver_history
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)
        AS version
    FROM flagged
)
SELECT user_id, version, country, device_type, count(*) AS events, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current
FROM numbered
GROUP BY user_id, version, country, device_type
