-- The rows of both Bronze tables, with their source and their parsed time ts.
SELECT *, {{parsed_event_time}} AS ts
FROM (
    SELECT *, 'file' AS source FROM bronze_events
    UNION ALL
    SELECT *, 'stream' FROM bronze_stream_events
)
