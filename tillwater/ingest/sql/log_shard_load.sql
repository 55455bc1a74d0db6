WITH records AS (
    SELECT * EXCLUDE (batch_id), date_trunc('hour', arrived_at) AS hour_start, count(*) AS copies
    FROM log_records
    GROUP BY ALL
), counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY shard_id, date_trunc('second', arrived_at)) AS in_second,
        count(*) OVER (PARTITION BY shard_id, hour_start, partition_key) AS of_key
    FROM records
)
SELECT shard_id, hour_start, sum(copies)::BIGINT AS deliveries, count(*) AS records,
    sum(length(data))::BIGINT AS data_chars, max(in_second) AS peak_per_second,
    first(partition_key ORDER BY of_key DESC, partition_key) AS top_key,
    max(of_key) AS top_key_records
FROM counted
GROUP BY ALL
