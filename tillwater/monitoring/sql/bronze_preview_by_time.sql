SELECT row_number() OVER (ORDER BY event_ts NULLS FIRST, event_id NULLS FIRST,
        event_type NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
        product_id NULLS FIRST, order_id NULLS FIRST, device_type NULLS FIRST,
        country NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST)::INT AS position,
    * EXCLUDE (ingested_at), count(*) OVER () AS total_rows
FROM bronze_stream_events
QUALIFY position <= 10
