-- The rows of objects, preceded by the eleven event fields of their doc.
SELECT doc ->> 'event_id' AS event_id, doc ->> 'event_type' AS event_type,
    doc ->> 'event_ts' AS event_ts, doc ->> 'user_id' AS user_id,
    doc ->> 'session_id' AS session_id, doc ->> 'product_id' AS product_id,
    doc ->> 'order_id' AS order_id, doc ->> 'device_type' AS device_type,
    doc ->> 'country' AS country, try_cast((doc -> 'amount')::TEXT AS DOUBLE) AS amount,
    doc ->> 'currency' AS currency, * EXCLUDE (doc)
FROM objects
