CASE WHEN hours_since_last_event <= 336 THEN 'OK'
    WHEN hours_since_last_event <= 720 THEN 'WARNING' ELSE 'STALE' END
