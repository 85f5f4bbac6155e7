"""Structured Streaming jobs: ingest, windows, block decisions, geo and statistics upkeep."""
