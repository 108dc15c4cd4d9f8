"""Reusable DataFrame transformations: cleaning, dimensions, aggregation and ranking."""
