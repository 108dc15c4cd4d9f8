"""Star schema monitoring metrics and checks for constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, literal, aliased_columns
from tripmart.functions.numbers import ratio
from tripmart.operators.codes import UNKNOWN_KEY
from tripmart.operators.combining import union_all
from tripmart.operators.star import (
    DROPOFF_ZONE,
    PAYMENT,
    PICKUP_DAY,
    PICKUP_TIME,
    PICKUP_ZONE,
    RATE,
    VENDOR,
    Star,
)
from tripmart.schemas import DIM_LOCATION, DIM_TIME, FACT_TRIPS, TableSpec

FOREIGN_KEYS = {
    "fk_vendor": VENDOR,
    "fk_pickup_location": PICKUP_ZONE,
    "fk_dropoff_location": DROPOFF_ZONE,
    "fk_payment_type": PAYMENT,
    "fk_rate_code": RATE,
    "fk_pickup_date": PICKUP_DAY,
}


def trip_metrics(star: Star) -> DataFrame:
    """Return the fact table's row count and average distance, duration and fare."""
    return star.totals().select(
        *aliased_columns(
            total_trips="records",
            avg_distance=ratio("miles", "records"),
            avg_duration=ratio("minutes", "records"),
            avg_fare=ratio("fare", "records"),
        )
    )


def fact_coverage(star: Star) -> DataFrame:
    """Return the fact table's row count and date key range, including invalid date keys."""
    return star.fact.agg(
        *aliased_columns(
            records="count(*)",
            min_date="min(pickup_date_key)",
            max_date="max(pickup_date_key)",
        )
    )


def table_row_counts(
    star: Star, dimensions: Iterable[TableSpec] = (DIM_LOCATION, DIM_TIME)
) -> DataFrame:
    """Return row counts for the fact table and each table in ``dimensions``."""
    tables = {spec.name: star.dimension(spec) for spec in dimensions} | {
        FACT_TRIPS.name: star.fact
    }
    counts = (
        df.select(*aliased_columns(table_name=literal(name), records="count(*)"))
        for name, df in tables.items()
    )
    return union_all(counts).orderBy("table_name")


def orphaned_pickup_times(star: Star) -> DataFrame:
    """Count fact rows whose pickup time key is missing from the time dimension."""
    join_key = PICKUP_TIME.key
    orphans = star.totals(join_key).join(
        star.members(PICKUP_TIME), join_key, "left_anti"
    )
    return orphans.agg(
        *aliased_columns(orphaned_pickup_times="coalesce(sum(records), 0)")
    )


def data_completeness(star: Star) -> DataFrame:
    """Return fact row counts, unknown key counts and load timestamps per source file."""
    aggregations = aliased_columns(
        total_records="count(*)",
        missing_vendor=f"count_if(vendor_key = {UNKNOWN_KEY})",
        missing_pickup_location=f"count_if(pickup_location_key = {UNKNOWN_KEY})",
        missing_dropoff_location=f"count_if(dropoff_location_key = {UNKNOWN_KEY})",
        missing_payment_type=f"count_if(payment_type_key = {UNKNOWN_KEY})",
        first_loaded="min(loaded_at)",
        last_loaded="max(loaded_at)",
    )
    file_stats = star.fact.groupBy("source_file").agg(*aggregations)
    return file_stats.orderBy(file_stats.source_file.asc_nulls_last())


def constraint_violations(star: Star, registry: DataFrame) -> DataFrame:
    """Count violations of each key constraint, including constraints with none.

    Each fact key column is read once: one scan shuffles only the trip IDs, and another checks
    the six foreign keys without shuffling fact rows.
    """
    key_matches = with_key_matches(star.fact, star, FOREIGN_KEYS)
    violation_counts = (
        _count_violations(
            star.fact,
            pk_fact_trips=_duplicate_count("trip_id"),
            not_null_trip_id="count_if(trip_id IS NULL)",
        ),
        _count_violations(
            star.dimension(DIM_LOCATION),
            pk_dim_location=_duplicate_count("location_key"),
        ),
        _count_violations(registry, unique_location_id=_duplicate_count("location_id")),
        _count_violations(
            key_matches, **{rule: f"count_if({rule} IS NULL)" for rule in FOREIGN_KEYS}
        ),
    )
    return union_all(violation_counts)


def with_key_matches(fact: DataFrame, star: Star, rules: Iterable[str]) -> DataFrame:
    """Add a column per foreign key rule: true if the key exists in its dimension, else null."""
    for rule in rules:
        role = FOREIGN_KEYS[rule]
        dim_keys = (
            star.dimension(role.dimension).select(role.dimension.keys[0]).distinct()
        )
        fact = fact.join(
            derive_columns(dim_keys.toDF(role.key), **{rule: "true"}), role.key, "left"
        )
    return fact


def _duplicate_count(column: str) -> str:
    return f"count(*) - count(DISTINCT {column})"


def _count_violations(rows: DataFrame, **rules: str) -> DataFrame:
    return rows.agg(*aliased_columns(**rules)).unpivot(
        [], list(rules), "rule_name", "violations"
    )
