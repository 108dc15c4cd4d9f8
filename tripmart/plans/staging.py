"""Stage raw records unchanged, partitioned by month, until their load succeeds.

Each layout has a table with its exact schema: ``staging_current`` and ``staging_legacy``. Further
schema drift in columns or types creates a numbered table such as ``staging_current_2``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from tripmart.errors import VerificationError
from tripmart.folders import RunOwnedFolder
from tripmart.operators.combining import union_all
from tripmart.operators.months import filter_months, monthly_counts
from tripmart.schemas import LINEAGE_COLUMNS
from tripmart.session import run_in_parallel
from tripmart.sources.landing import empty_delivery
from tripmart.sources.records import detect_layout
from tripmart.warehouse import MonthlyTable, Warehouse

# Rows per round trip and maximum concurrent connections when staging to a database.
JDBC_DEFAULTS = {"batchsize": "10000", "numPartitions": "16"}


def stage_trips(
    warehouse: Warehouse, deliveries: Iterable[DataFrame]
) -> list[RunOwnedFolder]:
    """Stage deliveries in their source layouts, overwriting any data staged for the same months."""
    deliveries_by_table: dict[MonthlyTable, list[DataFrame]] = {}
    for delivery in deliveries:
        deliveries_by_table.setdefault(
            _find_staging_table(warehouse, delivery), []
        ).append(delivery)
    write_tasks = [
        partial(table.write, union_all(dfs))
        for table, dfs in deliveries_by_table.items()
    ]
    loads = dict(
        zip(deliveries_by_table, run_in_parallel(warehouse.spark, write_tasks))
    )

    months = {
        month
        for load in loads.values()
        for month in load.partition_values("source_month")
    }
    for table in warehouse.staging_tables():
        if table in loads:
            table.publish(loads[table], months & table.months())
        else:
            table.drop_months(months)
    return list(loads.values())


def read_staged(
    warehouse: Warehouse, months: Iterable[int] | None = None
) -> list[DataFrame]:
    """Read staged records for the given months (all by default), one DataFrame per layout."""
    requested_months = None if months is None else set(months)
    staged = [table.read(requested_months) for table in warehouse.staging_tables()]
    return staged or [empty_delivery(warehouse.spark)]


def staged_counts(
    warehouse: Warehouse, months: Iterable[int] | None = None
) -> dict[int, int]:
    """Return the number of staged records per month, counted from the files."""
    staged = (
        delivery.select("source_month") for delivery in read_staged(warehouse, months)
    )
    return monthly_counts(union_all(staged), "source_month")


def stage_to_database(
    delivery: DataFrame, url: str, options: Mapping[str, str] | None = None
) -> dict[int, int]:
    """Stage a delivery to a database over JDBC, with one ``staging_yyyyMM`` table per month.

    Row counts are verified in the database, since a retried task may have inserted duplicates.
    """
    jdbc_options = {**JDBC_DEFAULTS, **(options or {}), "url": url}
    reader = delivery.sparkSession.read.format("jdbc").options(**jdbc_options)
    expected_counts = monthly_counts(delivery, "source_month")
    for month, expected_count in sorted(expected_counts.items()):
        table = f"staging_{month}"
        records = filter_months(delivery, "source_month", [month])
        records.write.format("jdbc").options(**jdbc_options, dbtable=table).mode(
            "overwrite"
        ).save()
        actual_count = reader.load(
            query=f"SELECT COUNT(*) AS staged FROM {table}"
        ).first()[0]
        if actual_count != expected_count:
            raise VerificationError(
                f"{table} holds {actual_count} rows instead of {expected_count}"
            )
    return expected_counts


def _find_staging_table(warehouse: Warehouse, delivery: DataFrame) -> MonthlyTable:
    """Return the first staging table for the delivery's layout with a matching or empty schema."""

    def get_source_schema(df: DataFrame) -> dict[str, str]:
        return {name: dtype for name, dtype in df.dtypes if name not in LINEAGE_COLUMNS}

    layout = detect_layout(delivery)
    schema = get_source_schema(delivery)
    candidates = (
        warehouse.staging_table(f"{layout}_{n}" if n > 1 else layout) for n in count(1)
    )
    table = next(
        table for table in candidates if get_source_schema(table.read()) in ({}, schema)
    )
    table.add_columns(schema)
    return table
