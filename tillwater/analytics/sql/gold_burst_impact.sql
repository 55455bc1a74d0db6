WITH calm AS (
    SELECT * FROM silver_history
    ANTI JOIN (SELECT * FROM {{burst_users}} WHERE user_id != 'u_guest') USING (user_id)
), sides AS (
    SELECT section, label, value AS all_users FROM {{gold_refresh_job}}
    UNION ALL BY NAME
    SELECT section, label, value AS without_bursts
    FROM (WITH silver_history AS (SELECT * FROM calm) SELECT * FROM {{gold_refresh_job}})
)
SELECT section, label, max(all_users) AS all_users, max(without_bursts) AS without_bursts
FROM sides
WHERE section != 'rows'
GROUP BY ALL
