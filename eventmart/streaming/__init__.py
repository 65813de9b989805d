"""Structured Streaming ingest and continuously maintained tables."""
