"""Structured Streaming jobs: the continuous ingest and streaming aggregates."""
