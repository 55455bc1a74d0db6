SELECT device_type, count(*) AS nb_events,
    (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100 AS pourcentage
FROM silver_history
GROUP BY device_type
