"""Structured Streaming versions of the ingest, refresh and extraction jobs."""
