WITH viewed AS (
    SELECT user_id, session_id, product_id, count(*) OVER (PARTITION BY product_id) AS reach
    FROM silver_history
    WHERE event_type = 'page_view' AND session_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_id, session_id, product_id
)
SELECT a.product_id,
    row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT
        AS position,
    b.product_id AS other_product_id, count(*) AS sessions_together,
    count(*) * (SELECT count(DISTINCT (user_id, session_id)) FROM viewed) / (a.reach * b.reach)
        AS lift
FROM viewed AS a JOIN viewed AS b USING (user_id, session_id)
WHERE a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.reach, b.reach
HAVING count(*) >= 2
QUALIFY position <= 10
