SELECT 'conversion' AS section, 'overall' AS label, rate_rounded AS value
FROM {{gold_conversion_overall}}
UNION ALL SELECT 'revenue', country, chiffre_affaires FROM {{gold_revenue_by_country}}
UNION ALL SELECT 'products', product_id, nb_ajouts_panier FROM {{gold_top_products}}
UNION ALL SELECT 'devices', device_type, pourcentage FROM {{gold_device_distribution}}
UNION ALL SELECT 'rows', 'conversion_rate', count(*) FROM {{gold_conversion_by_user}}
UNION ALL SELECT 'rows', 'ca_par_pays', count(*) FROM {{gold_revenue_by_country}}
UNION ALL SELECT 'rows', 'top_produits', count(*) FROM {{gold_top_products}}
UNION ALL SELECT 'rows', 'distribution_device', count(*) FROM {{gold_device_distribution}}
