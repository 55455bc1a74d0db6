-- The column text as JSON if it is one object, else null. DuckDB alone would also take trailing
-- commas, NaN and Infinity, so these are looked for outside the strings.
CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
    AND NOT regexp_matches(
        regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
    )
THEN text::JSON END
