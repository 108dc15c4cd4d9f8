"""Scalar SQL expression builders shared by all jobs.

Each takes and returns Spark SQL strings, so expressions are composable, work in both DataFrames
and catalog views, and compile to generated code without running Python on the executors.
"""
