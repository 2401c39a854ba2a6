"""Reusable DataFrame operators: aggregation, ordering, cleaning, lookups, sketches."""
