"""Structured Streaming versions of the reports, dedup, demand cells and ingest."""
