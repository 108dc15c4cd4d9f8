"""Entry points that run the graph jobs on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.network import catchments, centrality, travel_times
from tripmart.sources.dataset import Dataset


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank in the trip graph."""
    return centrality.zone_flow_rank(Dataset(spark, data_dir).star())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time for each pair of zones connected by observed routes."""
    return travel_times.zone_travel_times(Dataset(spark, data_dir).star())


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catchment that each zone belongs to."""
    return catchments.zone_catchments(Dataset(spark, data_dir).star())
