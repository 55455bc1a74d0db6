WITH buyers AS (
    SELECT user_id, (max(max(event_ts)::DATE) OVER () - max(event_ts)::DATE)::INT AS recency_days,
        count(*) AS frequency, coalesce(sum(amount::TEXT::DECIMAL(28, 9)), 0)::DOUBLE AS monetary
    FROM silver_history
    WHERE event_type = 'order_created'
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
