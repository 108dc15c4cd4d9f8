"""Incrementally maintained running totals that handle arbitrarily late records.

A watermark would drop late records, and a stateful aggregation without one keeps every group in
the state store indefinitely. The target table holds the state instead: each micro-batch is
aggregated separately and merged into the affected daily partitions. Other days are not rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.expressions import derive_columns, aliased_columns
from tripmart.functions.numbers import exact_sum, ratio
from tripmart.functions.times import slot_start
from tripmart.operators.cleaning import RULES, build_fact_wide, with_reject_reason
from tripmart.operators.months import monthly_counts
from tripmart.schemas import BOROUGH_REVENUE, FILE_QUALITY, ZONE_DEMAND, TableSpec
from tripmart.streaming.source import Feed
from tripmart.warehouse import Warehouse


@dataclass(frozen=True)
class RunningTotals:
    """A table of additive ``measures`` grouped by ``keys``, maintained by a single stream."""

    spec: TableSpec
    keys: Sequence[str]
    measures: Mapping[str, str]

    def start(
        self,
        warehouse: Warehouse,
        feed: Feed,
        transform: Callable[[DataFrame], DataFrame],
        every: str | None,
    ) -> StreamingQuery:
        """Start a query that applies ``transform`` to each batch and merges it into the totals."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.add(warehouse, transform(batch_df), batch_id)

        return feed.start(warehouse, self.spec, merge_batch, every)

    def add(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate one micro-batch and merge it into the table idempotently.

        Each row stores the id of the last batch merged into it. If the job stops between the write
        and the stream's commit, the batch is replayed and rows that already include it are unchanged.
        """
        table = warehouse.table(self.spec)
        increments_df = batch_df.groupBy(*self.keys).agg(
            *aliased_columns(**self.measures)
        )
        if not self.spec.partition_column:
            table.replace(self._merged(table.read(), increments_df, batch_id))
            return
        increments_df = increments_df.persist()
        try:
            affected_days = monthly_counts(increments_df, table.column)
            merged_df = self._merged(table.read(affected_days), increments_df, batch_id)
            num_partitions = max(
                min(
                    len(affected_days),
                    batch_df.sparkSession.sparkContext.defaultParallelism,
                ),
                1,
            )
            table.replace_months(merged_df.repartition(num_partitions, table.column))
        finally:
            increments_df.unpersist()

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current totals without the internal batch id and partition columns."""
        return warehouse.table(self.spec).read().drop("last_batch", "pickup_date_key")

    def _merged(
        self, existing_df: DataFrame, increments_df: DataFrame, batch_id: int
    ) -> DataFrame:
        already_applied = f"max(last_batch) >= {batch_id}"
        sum_exprs = {
            name: f"if({already_applied}, sum({name}) FILTER (WHERE last_batch IS NOT NULL), sum({name}))"
            for name in self.measures
        }
        combined_df = existing_df.unionByName(increments_df, allowMissingColumns=True)
        last_batch = f"greatest(max(last_batch), {batch_id})"
        return combined_df.groupBy(*self.keys).agg(
            *aliased_columns(**sum_exprs, last_batch=last_batch)
        )


_TRIP_REVENUE_MEASURES = {"trips": "count(*)", "revenue": exact_sum("fare_amount")}

ZONE_DEMAND_TOTALS = RunningTotals(
    ZONE_DEMAND,
    ("pickup_date_key", "window_start", "pickup_location_key"),
    _TRIP_REVENUE_MEASURES,
)
BOROUGH_REVENUE_TOTALS = RunningTotals(
    BOROUGH_REVENUE, ("pickup_date_key", "full_date", "borough"), _TRIP_REVENUE_MEASURES
)
FILE_QUALITY_TOTALS = RunningTotals(
    FILE_QUALITY,
    ("source_file",),
    {
        "records": "count(*)",
        **{reason: f"count_if(reason = '{reason}')" for reason in RULES},
        "valid_rows": "count_if(reason IS NULL)",
    },
)


def track_zone_demand(
    warehouse: Warehouse, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Start aggregating valid trips and their fares per 15-minute window and pickup zone."""

    def prepare_trips(records_df: DataFrame) -> DataFrame:
        window_start = slot_start("date(pickup_datetime)", "pickup_time_key")
        return derive_columns(build_fact_wide(records_df), window_start=window_start)

    return ZONE_DEMAND_TOTALS.start(warehouse, feed, prepare_trips, every)


def track_borough_revenue(
    warehouse: Warehouse, feed: Feed, zones_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start aggregating valid trips and their fares per day and borough, excluding unknown zones."""
    boroughs_df = zones_df.filter("location_id > 0").selectExpr(
        "location_id AS pickup_location_key", "borough"
    )

    def prepare_trips(records_df: DataFrame) -> DataFrame:
        matched_df = build_fact_wide(records_df).join(
            boroughs_df, "pickup_location_key"
        )
        return derive_columns(matched_df, full_date="date(pickup_datetime)")

    return BOROUGH_REVENUE_TOTALS.start(warehouse, feed, prepare_trips, every)


def track_file_quality(
    warehouse: Warehouse, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Start counting valid records and rejections by reason for each source file."""
    return FILE_QUALITY_TOTALS.start(warehouse, feed, with_reject_reason, every)


def borough_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the current trip count, revenue and average fare per day and borough."""
    totals_df = BOROUGH_REVENUE_TOTALS.read(warehouse)
    return derive_columns(
        totals_df, revenue="double(revenue)", avg_fare=ratio("revenue", "trips")
    )


def zone_demand(warehouse: Warehouse) -> DataFrame:
    """Return the current trip count and revenue per 15-minute window and zone."""
    return derive_columns(ZONE_DEMAND_TOTALS.read(warehouse), revenue="double(revenue)")


def file_quality(warehouse: Warehouse) -> DataFrame:
    """Return the current valid and rejected record counts per file."""
    return FILE_QUALITY_TOTALS.read(warehouse)
