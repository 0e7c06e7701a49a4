"""Structured Streaming jobs: continuous ingest and true PIT upkeep."""
