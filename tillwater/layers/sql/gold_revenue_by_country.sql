-- Totals are in billionths, so that the mean can be rounded in whole numbers.
WITH totals AS (
    SELECT country, sum(amount::TEXT::DECIMAL(28, 9)) AS total, count(amount) AS amounts,
        count(order_id) AS nb_commandes, (total * 1000000000)::HUGEINT AS billionths
    FROM silver_history
    WHERE event_type = 'order_created'
    GROUP BY country
)
SELECT country, round(total, 2)::DOUBLE AS chiffre_affaires, nb_commandes,
    sign(total) * ((abs(billionths) + 5000000 * amounts) // (10000000 * amounts)) / 100
        AS panier_moyen
FROM totals
