"""Readers for trip records, archives and zone lookups."""
