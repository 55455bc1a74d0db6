WITH counted AS (
    SELECT user_id, event_ts, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_ts)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM silver_history
)
SELECT user_id, max(recent) AS peak_events,
    first(event_ts ORDER BY recent DESC, event_ts) AS peak_at,
    count(*) FILTER (recent >= 20) AS burst_events, count(*) AS total_events
FROM counted
GROUP BY user_id
HAVING peak_events >= 20
