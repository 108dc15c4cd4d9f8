"""A Spark warehouse for taxi trip records: loading, auditing, reporting and modelling."""

__version__ = "0.1.0"
