"""Bronze ingestion from the real-time log and the landing zone, and audits of both sources."""
