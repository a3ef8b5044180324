"""Incremental forms of ingest and search with Structured Streaming."""
