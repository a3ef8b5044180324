"""Multi-step jobs: ingest, retry and search."""
