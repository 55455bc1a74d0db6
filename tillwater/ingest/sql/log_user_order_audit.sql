WITH records AS (
    SELECT DISTINCT shard_id, partition_key, sequence_number, arrived_at, data,
        {{parsed_event_time}} AS ts
    FROM (SELECT *, doc ->> 'event_ts' AS event_ts FROM {{decoded_records}})
), lags AS (
    SELECT *, (epoch_us(max(ts) OVER earlier) - epoch_us(ts)) / 1e6 AS lag
    FROM records
    WHERE ts IS NOT NULL
    WINDOW earlier AS (PARTITION BY shard_id, partition_key ORDER BY sequence_number
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT shard_id, partition_key, count(*) AS records, count(*) FILTER (lag > 0) AS out_of_order,
    greatest(max(lag), 0) AS max_lag_seconds
FROM lags
GROUP BY ALL
