SELECT product_id, count(*) AS nb_ajouts_panier
FROM silver_history
WHERE event_type = 'add_to_cart'
GROUP BY ALL
ORDER BY nb_ajouts_panier DESC, product_id NULLS FIRST
LIMIT 10
