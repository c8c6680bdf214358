"""Structured Streaming versions of the month ingest and of request scoring."""
