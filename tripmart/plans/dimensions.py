"""Create the star schema and maintain its dimension tables.

Seeding, calendar extension and member inference only insert missing rows, so they are idempotent.
"""

from __future__ import annotations

from datetime import date
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame

from tripmart.folders import utc_now
from tripmart.functions.expressions import derive_columns, literal
from tripmart.operators import calendar, locations
from tripmart.operators.star import standard_dimension
from tripmart.schemas import (
    DIM_DATE,
    DIMENSIONS,
    FACT_TRIPS,
    LOCATION_REGISTRY,
    TableSpec,
)
from tripmart.session import checkpoint, run_in_parallel
from tripmart.warehouse import Table, Warehouse


class SeedMode(StrEnum):
    """Controls when seed rows are inserted into a dimension."""

    IF_EMPTY = "if_empty"
    ABSENT_KEYS = "absent_keys"


def seed_dimension(table: Table, seed_df: DataFrame, key: str, mode: SeedMode) -> None:
    """Seed an empty table, or insert only rows with a new ``key``, depending on ``mode``."""
    if SeedMode(mode) is SeedMode.ABSENT_KEYS:
        _add_members(table, seed_df.join(table.read(), key, "left_anti"))
    elif table.read().isEmpty():
        table.replace(seed_df)


def seed_registry(warehouse: Warehouse, zones: DataFrame, mode: SeedMode) -> int:
    """Seed the location registry from ``zones`` with new surrogate keys; return the count added."""
    table = warehouse.table(LOCATION_REGISTRY)
    if SeedMode(mode) is SeedMode.IF_EMPTY and not table.read().isEmpty():
        return 0
    members = locations.new_registry_members(table.read(), zones)
    return _add_members(table, derive_columns(members, created_at=literal(utc_now())))


def bootstrap(warehouse: Warehouse, zones: DataFrame) -> None:
    """Create any missing star schema tables and seed each empty dimension."""

    def seed_if_empty(spec: TableSpec) -> None:
        seed_df = standard_dimension(spec, zones).hint("rebalance")
        seed_dimension(
            warehouse.table(spec), seed_df, spec.column_names[0], SeedMode.IF_EMPTY
        )

    warehouse.table(FACT_TRIPS)
    run_in_parallel(
        warehouse.spark, [partial(seed_if_empty, spec) for spec in DIMENSIONS]
    )


def extend_dim_date(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    week_starts_on: str = "Monday",
) -> int:
    """Append missing dates from ``start_date`` to ``end_date``; return the count added."""
    table = warehouse.table(DIM_DATE)
    dates = calendar.dim_date(warehouse.spark, start_date, end_date, week_starts_on)
    return _add_members(table, dates.join(table.read(), "date_key", "left_anti"))


def infer_locations(warehouse: Warehouse, fact: DataFrame) -> int:
    """Append placeholders for missing zones referenced by ``fact``; return the count added."""
    referenced_ids = locations.used_location_ids(
        fact, "pickup_location_key", "dropoff_location_key"
    )
    table = warehouse.locations
    return _add_members(
        table, locations.missing_locations(table.read(), referenced_ids)
    )


def update_zones(warehouse: Warehouse, zones: DataFrame) -> None:
    """Upsert new and renamed zones. This also replaces placeholder names with real ones."""
    warehouse.locations.replace(
        locations.with_zone_updates(warehouse.locations.read(), zones)
    )


def assign_location_keys(warehouse: Warehouse, location_ids: DataFrame) -> int:
    """Assign a surrogate key to each unregistered ``location_id``; return the count added."""
    return seed_registry(
        warehouse, locations.placeholder_zones(location_ids), SeedMode.ABSENT_KEYS
    )


def borough_to_county(warehouse: Warehouse, counties: DataFrame) -> None:
    """Replace stored borough names with county names. Each run remaps a zone at most once."""
    warehouse.locations.replace(
        locations.with_county_names(warehouse.locations.read(), counties)
    )


def _add_members(table: Table, members: DataFrame) -> int:
    """Append members and return their count, avoiding an empty file in the common no-op case."""
    members = checkpoint(members)
    if count := members.count():
        table.append(members)
    return count
