SELECT batch_id, sequence_number, shard_id, arrived_at, data,
    CASE WHEN payload IS NULL THEN 'bad_base64' WHEN text IS NULL THEN 'bad_utf8'
        ELSE 'not_json_object' END AS reason,
    octet_length(payload) AS payload_bytes, left(hex(payload), 400) AS preview_hex
FROM {{decoded_records}}
WHERE doc IS NULL
