WITH RECURSIVE carted AS (
    SELECT DISTINCT user_id, session_id, product_id
    FROM silver_history
    WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL AND product_id IS NOT NULL
), subsets AS (
    SELECT user_id, session_id, [product_id] AS items FROM carted
    UNION ALL
    SELECT user_id, session_id, list_append(items, product_id)
    FROM subsets JOIN carted USING (user_id, session_id)
    WHERE product_id > items[-1] AND len(items) < 4
), counted AS (
    SELECT items, count(*) AS baskets,
        (SELECT count(DISTINCT (user_id, session_id)) FROM carted) AS total
    FROM subsets
    GROUP BY items
)
SELECT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
    baskets, baskets / total AS support
FROM counted
WHERE len(items) >= 2 AND baskets >= 3 AND 10000 * baskets >= total
