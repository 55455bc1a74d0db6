WITH rules (layer, rule) AS (VALUES
    ('bronze', 'non_null_event_id'), ('silver', 'valid_event_type'),
    ('silver', 'valid_device_type'), ('silver', 'non_null_user_id'),
    ('silver', 'non_null_timestamp'), ('silver', 'order_has_amount'), ('silver', 'positive_amount')
)
SELECT layer, rule, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok) AS failed
FROM rules LEFT JOIN {{rule_results}} USING (rule)
GROUP BY ALL
