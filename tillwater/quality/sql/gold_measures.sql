-- The four Gold tables as one row per key and numeric column.
SELECT 'conversion_rate' AS table_name, user_id AS row_key,
    unnest(['nb_page_views', 'nb_add_to_cart', 'nb_orders']) AS measure,
    unnest([nb_page_views, nb_add_to_cart, nb_orders])::DOUBLE AS value
FROM {{gold_conversion_by_user}}
UNION ALL
SELECT 'ca_par_pays', country, unnest(['chiffre_affaires', 'nb_commandes', 'panier_moyen']),
    unnest([chiffre_affaires, nb_commandes, panier_moyen])
FROM {{gold_revenue_by_country}}
UNION ALL
SELECT 'top_produits', product_id, 'nb_ajouts_panier', nb_ajouts_panier
FROM {{gold_top_products}}
UNION ALL
SELECT 'distribution_device', device_type, unnest(['nb_events', 'pourcentage']),
    unnest([nb_events, pourcentage])
FROM {{gold_device_distribution}}
