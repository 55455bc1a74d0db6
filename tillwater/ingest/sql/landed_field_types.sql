-- One row per landed JSON object and top-level key.
SELECT file_name, line_no, ingest_date, entry.key AS field,
    CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type
FROM {{landed_objects}} AS lines, json_each(lines.doc) AS entry
