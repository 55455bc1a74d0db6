-- Log records, with payload, text and doc set as far as decoding gets.
WITH compact AS (
    SELECT *, regexp_replace(data, '\s', '', 'g') AS digits FROM log_records
), payloads AS (
    SELECT * EXCLUDE (digits),
        CASE WHEN regexp_full_match(
            digits, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?'
        ) THEN from_base64(digits || repeat('=', (4 - length(digits) % 4) % 4)) END AS payload
    FROM compact
), texts AS (
    SELECT *, try(decode(payload)) AS text FROM payloads
)
SELECT *, arrived_at::DATE AS ingest_date, {{json_object}} AS doc
FROM texts
