"""Structured Streaming ingest: documents and requests loaded as they land."""
