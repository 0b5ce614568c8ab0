"""Streaming jobs: continuously maintained counts, history ingest and alerts."""
