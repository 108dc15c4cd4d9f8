"""Queries that run the streaming jobs on a dataset's trip records using a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.locations import dim_location
from tripmart.sources.dataset import Dataset
from tripmart.streaming import totals
from tripmart.streaming.ingest import ingest_trips
from tripmart.streaming.source import RecordFeed
from tripmart.warehouse import Warehouse


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records into an empty fact table and return its monthly totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.locations.replace(dim_location(dataset.zones()))
    ingest_trips(warehouse, _records(dataset)).awaitTermination()
    monthly_totals_df = warehouse.star().totals("pickup_month")
    return monthly_totals_df.selectExpr(
        "pickup_month",
        "records AS fact_rows",
        "trips AS trip_ids",
        "double(fare) AS total_fare",
        "minutes AS total_minutes",
    )


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return pickups and revenue per 15-minute window and zone."""
    warehouse = Warehouse.scratch(spark)
    totals.track_zone_demand(
        warehouse, _records(Dataset(spark, data_dir))
    ).awaitTermination()
    return totals.zone_demand(warehouse)


def stream_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return trip counts and revenue per day and borough."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    totals.track_borough_revenue(
        warehouse, _records(dataset), dataset.zones()
    ).awaitTermination()
    return totals.borough_revenue(warehouse)


def stream_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return valid and rejected record counts per file."""
    warehouse = Warehouse.scratch(spark)
    totals.track_file_quality(
        warehouse, _records(Dataset(spark, data_dir))
    ).awaitTermination()
    return totals.file_quality(warehouse)


def _records(dataset: Dataset) -> RecordFeed:
    return RecordFeed(dataset.spark, dataset.path("trip_records"))
