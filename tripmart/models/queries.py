"""Entry points that run the models on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import anomalies, demand, quotes, zone_types
from tripmart.sources.dataset import Dataset


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips before June 2024 and return actual and predicted minutes for the rest."""
    return quotes.predict_trip_duration(Dataset(spark, data_dir).star())


def predict_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips before June 2024 and return actual and predicted fares for the rest."""
    return quotes.predict_fare(Dataset(spark, data_dir).star())


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast pickups per zone for the four weeks from 1 April 2024."""
    return demand.forecast_zone_demand(Dataset(spark, data_dir).star())


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    return zone_types.cluster_zone_profiles(Dataset(spark, data_dir).star())


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trips whose distance, duration or fare is an outlier."""
    return anomalies.unusual_trips(Dataset(spark, data_dir).star())
