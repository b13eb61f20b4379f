"""Reusable DataFrame operators: cleaning, quality profiles, aggregation, skew-safe ranking, graphs."""
