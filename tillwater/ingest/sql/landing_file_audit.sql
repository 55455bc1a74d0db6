WITH files AS (
    SELECT file_name, min(landed_at) AS landed_at, count(*) AS line_count,
        count(*) FILTER (is_blank) AS blank_lines,
        count(*) FILTER (NOT is_blank AND doc IS NULL) AS malformed_lines,
        list(line ORDER BY line_no) AS content
    FROM {{landed_objects}}
    GROUP BY ALL
)
SELECT * EXCLUDE (content),
    nullif(first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name), file_name)
        AS duplicate_of
FROM files
