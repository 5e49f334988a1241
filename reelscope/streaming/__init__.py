"""Structured Streaming ingest of the rating feed."""
