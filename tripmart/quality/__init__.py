"""Data quality checks for the warehouse and its source files."""
