WITH timed AS (
    SELECT *, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS delay FROM {{both_bronze_paths}}
), days AS (
    SELECT source, ingested_at::DATE AS ingest_date, count(*) AS row_count,
        count(*) - count(delay) AS unreadable_rows, count(*) FILTER (delay < 0) AS early_rows,
        count(*) FILTER (delay >= 86400) AS late_rows,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM timed
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(50 * len(delays) + 99) // 100] AS p50_seconds,
    delays[(95 * len(delays) + 99) // 100] AS p95_seconds,
    delays[(99 * len(delays) + 99) // 100] AS p99_seconds, delays[-1] AS max_seconds
FROM days
