"""Monitoring of data freshness, ingestion latency and volume."""
