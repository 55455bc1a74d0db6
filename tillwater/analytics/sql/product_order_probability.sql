WITH RECURSIVE moves AS (
    SELECT * FROM {{session_steps}} WHERE event_type != 'order_created'
), states AS (
    SELECT event_type, product_id, count(*) AS visits,
        count(*) FILTER (next_type = 'order_created') AS direct
    FROM moves
    GROUP BY ALL
), chances AS (
    SELECT 0 AS step, *, 0::DOUBLE AS chance FROM states
    UNION ALL (
        WITH held AS (SELECT * FROM chances), onward AS (
            SELECT moves.event_type, moves.product_id, sum(chance) AS later
            FROM moves JOIN held
                ON held.event_type = next_type AND held.product_id IS NOT DISTINCT FROM next_product
            GROUP BY ALL
        )
        SELECT step + 1, held.event_type, held.product_id, visits, direct,
            (direct + coalesce(later, 0)) / visits
        FROM held LEFT JOIN onward ON held.event_type = onward.event_type
            AND held.product_id IS NOT DISTINCT FROM onward.product_id
        WHERE step < 20
    )
)
SELECT event_type, product_id, visits, chance AS order_probability FROM chances WHERE step = 20
