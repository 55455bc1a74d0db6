WITH checks AS (
    SELECT DISTINCT table_name, checked_at,
        (epoch_us(checked_at) - epoch_us(last_event_ts)) / 3600e6 AS lag
    FROM freshness_checks
    WHERE last_event_ts IS NOT NULL
)
SELECT table_name, count(*) AS checks, avg(lag) AS mean_lag_hours,
    arg_max(lag, checked_at) AS latest_lag_hours,
    if(count(*) > 1, regr_slope(lag, epoch_us(checked_at) / 86400e6), NULL) AS slope_hours_per_day
FROM checks
GROUP BY table_name
