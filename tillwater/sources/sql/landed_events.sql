-- Bronze as the landed lines give it, with the place of each line.
WITH objects AS (
    SELECT doc, file_name, line_no, landed_at, landed_at AS ingested_at
    FROM {{landed_objects}}
    WHERE NOT is_blank
)
SELECT * FROM {{event_fields}}
