WITH days AS (
    SELECT ingested_at::DATE AS ingest_date, rule, count(*) AS judged,
        count(*) FILTER (NOT ok) AS failed
    FROM {{rule_results}}
    GROUP BY ALL
), compared AS (
    SELECT today.*, sum(earlier.judged) AS judged_before, sum(earlier.failed) AS failed_before
    FROM days AS today LEFT JOIN days AS earlier
        ON earlier.rule = today.rule AND today.ingest_date - earlier.ingest_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT ingest_date, rule, judged, failed, failed / judged AS fail_rate,
    failed_before / judged_before AS baseline_rate,
    (fail_rate - baseline_rate)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / judged + 1 / judged_before)), 0) AS z_score,
    (z_score >= 3 AND fail_rate >= 1.5 * baseline_rate) IS TRUE AS alert
FROM (SELECT *, (failed + failed_before) / (judged + judged_before) AS pooled FROM compared)
