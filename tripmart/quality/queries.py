"""Entry points for running the data quality checks on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.quality import delivery_checks, warehouse_checks
from tripmart.sources.dataset import Dataset


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count and average distance, duration and fare."""
    return warehouse_checks.trip_metrics(Dataset(spark, data_dir).star())


def fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count and date key range."""
    return warehouse_checks.fact_coverage(Dataset(spark, data_dir).star())


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the fact table and the time and location dimensions."""
    return warehouse_checks.table_row_counts(Dataset(spark, data_dir).star())


def orphaned_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows whose pickup time key is missing from the time dimension."""
    return warehouse_checks.orphaned_pickup_times(Dataset(spark, data_dir).star())


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact row counts, unknown key counts and load timestamps per source file."""
    return warehouse_checks.data_completeness(Dataset(spark, data_dir).star())


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each primary key, unique, not-null and foreign key constraint."""
    dataset = Dataset(spark, data_dir)
    return warehouse_checks.constraint_violations(
        dataset.star(), dataset.table("location_registry")
    )


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's landed file with the fact table."""
    dataset = Dataset(spark, data_dir)
    return delivery_checks.reconcile_loads(dataset.records(), dataset.fact())


def compare_file_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived copy with the landed file for the same month."""
    dataset = Dataset(spark, data_dir)
    archive = dataset.table("archived_trip_records")
    landed = dataset.table("trip_records")
    return delivery_checks.compare_file_copies(archive, landed)


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per group of duplicate trip records."""
    records = Dataset(spark, data_dir).table("trip_records")
    duplicate_groups = delivery_checks.repeated_records(
        records, numbered_on_arrival=True
    )
    return duplicate_groups.drop("first_file", "last_file")


def fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each negative-fare record with the trip that it reverses, if there is one."""
    records = Dataset(spark, data_dir).table("trip_records")
    pairs = delivery_checks.fare_reversals(records, numbered_on_arrival=True)
    return pairs.drop("reversal_file", "original_file")


def overstated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded, reversed, duplicate and net fare totals per month."""
    records = Dataset(spark, data_dir).table("trip_records")
    return delivery_checks.overstated_revenue(records, numbered_on_arrival=True)
