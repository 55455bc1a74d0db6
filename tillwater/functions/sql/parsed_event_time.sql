-- The instant that the text column event_ts names, or null.
CASE WHEN regexp_full_match(
    trim(event_ts), '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
) THEN try_cast(trim(event_ts) AS TIMESTAMPTZ) END
