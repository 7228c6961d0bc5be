"""Structured Streaming jobs for file ingestion and incrementally maintained tables."""
