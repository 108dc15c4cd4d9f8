"""Queries that run the source readers against a dataset folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.archive import prefer_archived
from tripmart.sources.dataset import Dataset
from tripmart.sources.records import conform_all, profile, select_months
from tripmart.sources.zone_csv import parse_zone_lines


def read_trip_files(
    spark: SparkSession, data_dir: str, months: Iterable[int] | None = None
) -> DataFrame:
    """Read and conform the landed records of both layouts for ``months`` (all if ``None``)."""
    return conform_all(select_months(Dataset(spark, data_dir).deliveries(), months))


def read_archived_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each month's latest archived snapshot, falling back to its landed file."""
    dataset = Dataset(spark, data_dir)
    return prefer_archived(
        dataset.table("archived_trip_records"), dataset.table("trip_records")
    )


def read_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the supplementary zone file and flag malformed lines."""
    return parse_zone_lines(Dataset(spark, data_dir).table("zone_file_lines"))


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, column names and pickup time range of each landed file."""
    return profile(Dataset(spark, data_dir).deliveries())
