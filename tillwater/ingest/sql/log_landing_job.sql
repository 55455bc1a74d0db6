SELECT batch_id, count(*) AS records, count(doc) AS processed, count(*) - count(doc) AS skipped,
    min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence
FROM {{decoded_records}}
GROUP BY ALL
