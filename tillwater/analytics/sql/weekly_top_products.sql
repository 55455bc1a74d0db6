WITH ranked AS (
    SELECT country, date_trunc('week', event_ts)::DATE AS week_start,
        row_number() OVER (PARTITION BY country, week_start ORDER BY count(*) DESC, product_id)::INT
            AS position,
        product_id, count(*) AS carts,
        count(*) / sum(count(*)) OVER (PARTITION BY country, week_start) AS share
    FROM silver_history
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
    GROUP BY country, week_start, product_id
)
SELECT ranked.*, earlier.position AS previous_position
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.country IS NOT DISTINCT FROM ranked.country
    AND earlier.week_start = ranked.week_start - 7 AND earlier.product_id = ranked.product_id
WHERE ranked.position <= 10
