"""Structured Streaming versions of hit ingestion and the daily ranking."""
