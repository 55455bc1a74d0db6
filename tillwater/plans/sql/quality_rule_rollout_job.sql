WITH arrivals AS (
    SELECT *, ingested_at >= TIMESTAMPTZ '2026-05-18' AS is_after, [
        {rule: 'known_country', ok: (country IN ('FR', 'DE', 'ES', 'IT')) IS TRUE},
        {rule: 'euro_currency', ok: (currency = 'EUR') IS TRUE},
        {rule: 'non_null_session_id', ok: session_id IS NOT NULL}
    ] AS added
    FROM {{judged_arrivals}}
), silver_history AS (
    SELECT * FROM arrivals
    WHERE failures = [] AND (NOT is_after OR list_bool_and([result.ok FOR result IN added]))
), judgements AS (
    SELECT rule, ok FROM {{rule_results}}
    UNION ALL SELECT unnest(added, recursive := true) FROM arrivals WHERE is_after
), tallies AS (
    SELECT if(ok, 'passed', 'failed') AS section, rule, 1 AS n FROM judgements
    UNION ALL
    SELECT 'legacy', rule, (NOT ok)::INT
    FROM (SELECT unnest(added, recursive := true) FROM silver_history WHERE NOT is_after)
    UNION ALL
    SELECT section, unnest(['known_country', 'euro_currency', 'non_null_session_id']), 0
    FROM (VALUES ('passed'), ('failed'), ('legacy')) sections(section)
    UNION ALL
    SELECT section, unnest(['non_null_event_id', 'valid_event_type', 'valid_device_type',
        'non_null_user_id', 'non_null_timestamp', 'order_has_amount', 'positive_amount']), 0
    FROM (VALUES ('passed'), ('failed')) sections(section)
)
SELECT * FROM {{gold_refresh_job}}
UNION ALL SELECT 'rows', 'silver', count(*) FROM silver_history
UNION ALL SELECT section, rule, sum(n) FROM tallies GROUP BY ALL
