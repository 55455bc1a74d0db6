"""Structured Streaming jobs for live events, and their shared utilities."""
