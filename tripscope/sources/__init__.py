"""Readers for trip files and the zone lookup; CSV, Parquet and model writers."""
