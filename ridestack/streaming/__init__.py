"""Structured Streaming jobs: incremental bronze ingest, silver append, live hourly demand."""
