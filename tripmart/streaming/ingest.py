"""Exactly-once streaming ingestion of trip records into the fact table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.expressions import aliased_columns
from tripmart.functions.numbers import exact_sum
from tripmart.operators.cleaning import Transform, build_fact_wide, valid_routes
from tripmart.operators.months import (
    BATCH_MONTHS,
    filter_months,
    month_batches,
    collect_monthly_aggregates,
)
from tripmart.plans.dimensions import infer_locations
from tripmart.plans.run_log import SUCCESS
from tripmart.schemas import FACT_TRIPS, LOAD_RUNS
from tripmart.session import checkpoint, wide_row_codegen
from tripmart.streaming.landing import LandingFeed
from tripmart.streaming.source import Feed
from tripmart.warehouse import Warehouse


def ingest_trips(
    warehouse: Warehouse,
    feed: Feed,
    every: str | None = None,
    transforms: Sequence[Transform] = (),
) -> StreamingQuery:
    """Start appending a feed's records to the fact table. A restart reads only new files."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_trips(warehouse, batch_df, transforms)

    return feed.start(warehouse, FACT_TRIPS, write_batch, every)


def watch_landing(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start ingesting a landing folder; see :class:`LandingFeed` for the file validation rules."""
    return ingest_trips(warehouse, LandingFeed(warehouse.spark, folder), every)


def landing_report(warehouse: Warehouse) -> DataFrame:
    """Return each logged month's status (``loaded`` or failure reason), row count and total fare."""
    status_expr = f"max_by(if(run_state = '{SUCCESS}', 'loaded', last_task), run_id)"
    status_df = (
        warehouse.table(LOAD_RUNS)
        .read()
        .groupBy("source_month")
        .agg(*aliased_columns(status=status_expr))
    )
    fact_totals_df = (
        warehouse.fact.read()
        .groupBy(*aliased_columns(source_month="pickup_month"))
        .agg(
            *aliased_columns(
                fact_rows="count(*)", fact_fare=f"double({exact_sum('fare_amount')})"
            )
        )
    )
    return status_df.join(fact_totals_df, "source_month", "left").fillna(0)


def append_new_trips(
    warehouse: Warehouse, records: DataFrame, transforms: Sequence[Transform] = ()
) -> None:
    """Append valid conformed records whose ``trip_id`` is not already in the fact table.

    Trip ids are deterministic, so replaying all or part of a batch is idempotent. The anti join
    reads only existing rows from the batch's months and source file range; Parquet statistics
    prune the rest. Records for new months skip the anti join entirely.
    """
    route_columns = (
        "source_month",
        "source_file",
        "pickup_location_key",
        "dropoff_location_key",
    )
    routes_df = checkpoint(valid_routes(records).select(*route_columns).distinct())
    file_ranges = collect_monthly_aggregates(
        routes_df,
        "source_month",
        first_file="min(source_file)",
        last_file="max(source_file)",
    )
    infer_locations(warehouse, routes_df)

    def build_trips(months: Iterable[int]) -> DataFrame:
        return build_fact_wide(
            filter_months(records, "source_month", months), transforms=transforms
        )

    existing_months = warehouse.fact.months().intersection(file_ranges)
    with wide_row_codegen(records.sparkSession):
        for month_batch in month_batches(
            file_ranges.keys() - existing_months, BATCH_MONTHS
        ):
            warehouse.fact.replace_months(build_trips(month_batch))
        if existing_months:
            in_file_range = F.col("source_file").between(
                min(file_ranges[month].first_file for month in existing_months),
                max(file_ranges[month].last_file for month in existing_months),
            )
            existing_ids_df = (
                warehouse.fact.read(existing_months)
                .filter(in_file_range)
                .select("trip_id")
            )
            new_trips_df = build_trips(existing_months).join(
                existing_ids_df, "trip_id", "left_anti"
            )
            warehouse.fact.append(new_trips_df, existing_months)
