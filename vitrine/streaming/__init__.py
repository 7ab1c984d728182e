"""Structured Streaming jobs: log ingestion and the continuous window queries."""
