"""Event sources: the landing zone, the real-time log, archives and archive replay."""
