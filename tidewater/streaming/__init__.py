"""Structured Streaming ingest of extracts and elevation tiles as files land."""
