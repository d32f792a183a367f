"""Structured Streaming jobs: dump ingestion, daily votes and sentiment counts."""
