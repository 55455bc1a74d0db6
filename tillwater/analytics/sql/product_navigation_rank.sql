WITH RECURSIVE moves AS (
    SELECT product_id AS source, lead(product_id)
        OVER (PARTITION BY user_id, session_id ORDER BY event_ts, event_id) AS target
    FROM silver_history
    WHERE event_type = 'page_view' AND product_id IS NOT NULL AND session_id IS NOT NULL
    QUALIFY source != target
), nodes AS (
    SELECT node, count(*) FILTER (side = 'target') AS in_weight,
        count(*) FILTER (side = 'source') AS out_weight, count(*) OVER () AS n
    FROM moves UNPIVOT (node FOR side IN (source, target))
    GROUP BY node
), scores AS (
    SELECT 0 AS step, node, 1 / n AS score FROM nodes
    UNION ALL (
        WITH held AS (
            SELECT *, sum(if(out_weight = 0, score, 0)) OVER () AS dangling
            FROM scores JOIN nodes USING (node)
        ), flows AS (
            SELECT target AS node, sum(score / out_weight) AS inflow
            FROM held JOIN moves ON source = held.node
            GROUP BY target
        )
        SELECT step + 1, node, 0.15 / n + 0.85 * (coalesce(inflow, 0) + dangling / n)
        FROM held LEFT JOIN flows USING (node)
        WHERE step < 20
    )
)
SELECT node AS product_id, score, in_weight, out_weight
FROM scores JOIN nodes USING (node)
WHERE step = 20
