WITH dated AS (
    SELECT *, date_trunc('week', event_ts)::DATE AS event_week,
        min(event_week) OVER (PARTITION BY user_id) AS cohort_week
    FROM silver_history
), sized AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_week) AS cohort_users FROM dated
)
SELECT cohort_week, ((event_week - cohort_week) // 7)::INT AS week_offset, cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'order_created') AS buyers,
    active_users / cohort_users AS retention,
    coalesce(sum(amount) FILTER (event_type = 'order_created'), 0) AS revenue
FROM sized
GROUP BY cohort_week, week_offset, cohort_users
