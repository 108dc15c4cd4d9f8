"""Entry points that run cleaning and build dimensions from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import cleaning, locations
from tripmart.sources.dataset import Dataset


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core fact columns for each valid landed record."""
    return cleaning.build_fact(Dataset(spark, data_dir).records())


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the zone lookup."""
    return locations.dim_location(Dataset(spark, data_dir).zones())
