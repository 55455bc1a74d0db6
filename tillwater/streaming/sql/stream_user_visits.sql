WITH flagged AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
        + INTERVAL 30 MINUTE AS follows_gap
    FROM {{on_time_events}}
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM flagged
)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'order_created') AS orders,
    coalesce(sum(amount) FILTER (event_type = 'order_created'), 0) AS revenue
FROM numbered
GROUP BY user_id, visit
