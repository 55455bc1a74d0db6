-- Landing lines, with doc set where the line is one JSON object.
SELECT *, landed_at::DATE AS ingest_date, NOT regexp_matches(line, '\S') AS is_blank,
    {{json_object}} AS doc
FROM (SELECT *, line AS text FROM landing_lines)
