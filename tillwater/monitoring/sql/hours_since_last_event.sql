-- Hours from last_event_ts to checked_at. A hundredth of an hour is 36 seconds.
round((floor(epoch(checked_at)) - floor(epoch(last_event_ts))) / 36) / 100
