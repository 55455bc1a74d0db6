WITH spans AS (
    SELECT event_date, user_id, event_type, event_date - event_ts::DATE AS age
    FROM (SELECT DISTINCT event_ts::DATE AS event_date FROM silver_history)
    JOIN silver_history ON event_ts::DATE BETWEEN event_date - 29 AND event_date
)
SELECT event_date, count(DISTINCT user_id) FILTER (age < 1) AS users_1d,
    count(DISTINCT user_id) FILTER (age < 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
    count(DISTINCT user_id) FILTER (event_type = 'order_created') AS buyers_30d,
    100 * buyers_30d / users_30d AS conversion_30d_pct
FROM spans
GROUP BY event_date
