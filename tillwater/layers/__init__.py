"""Rebuilds, incremental merges and restatements of the Silver and Gold layers."""
