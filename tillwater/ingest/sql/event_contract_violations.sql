WITH form (field, is_required, expected, allowed) AS (VALUES
    ('event_id', true, 'string', NULL),
    ('event_type', true, 'string', ['page_view', 'add_to_cart', 'order_created']),
    ('event_ts', true, 'string', NULL),
    ('user_id', true, 'string', NULL),
    ('session_id', true, 'string', NULL),
    ('product_id', false, 'string', NULL),
    ('order_id', false, 'string', NULL),
    ('device_type', true, 'string', ['mobile', 'desktop', 'tablet']),
    ('country', true, 'string', NULL),
    ('amount', false, 'number', NULL),
    ('currency', true, 'string', NULL)
), checked AS (
    SELECT file_name, line_no, field,
        CASE WHEN json_type IS NULL THEN if(is_required, 'missing', NULL)
            WHEN json_type != expected AND (is_required OR json_type != 'null') THEN 'wrong_type'
            WHEN NOT list_contains(allowed, doc ->> field) THEN 'not_allowed' END AS rule
    FROM (SELECT * FROM {{landed_objects}} JOIN form ON doc IS NOT NULL)
    LEFT JOIN {{landed_field_types}} USING (file_name, line_no, field)
)
SELECT * FROM checked WHERE rule IS NOT NULL
UNION ALL
SELECT file_name, line_no, '$', 'not_object' FROM {{landed_objects}}
WHERE doc IS NULL AND NOT is_blank
