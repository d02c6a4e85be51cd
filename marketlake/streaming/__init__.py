"""Structured Streaming ingestion of files as they land."""
