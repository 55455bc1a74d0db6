SELECT landed_at::DATE AS ingest_date, count(DISTINCT file_name) AS source_files,
    count(*) AS line_count, count(DISTINCT line) AS distinct_lines,
    sum(strlen(line))::BIGINT AS line_bytes,
    ceil(sum(strlen(line) + 1) / 120e6)::BIGINT AS output_files
FROM landing_lines
GROUP BY ALL
