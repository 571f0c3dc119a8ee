"""Reusable query plan patterns that preserve parallelism on skewed keys."""
