"""Structured Streaming ingest into the bar tables."""
