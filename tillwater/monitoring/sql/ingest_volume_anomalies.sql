WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ingested_at)), max(ingested_at),
        INTERVAL 1 HOUR)) AS hour_start
    FROM bronze_events
), hours AS (
    SELECT hour_start, count(ingested_at) AS row_count
    FROM calendar LEFT JOIN bronze_events ON date_trunc('hour', ingested_at) = hour_start
    GROUP BY ALL
), expected AS (
    SELECT hours.*, if(count(past.row_count) = 7, median(past.row_count), NULL)::BIGINT
        AS expected_rows
    FROM hours LEFT JOIN hours AS past
        ON hour(past.hour_start) = hour(hours.hour_start)
        AND hours.hour_start::DATE - past.hour_start::DATE BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *,
    CASE WHEN coalesce(expected_rows, 0) = 0 THEN 'unknown' WHEN row_count = 0 THEN 'silent'
        WHEN row_count < expected_rows / 2 THEN 'low' WHEN row_count > 2 * expected_rows THEN 'high'
        ELSE 'normal' END AS status
FROM expected
