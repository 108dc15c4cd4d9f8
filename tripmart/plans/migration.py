"""Migrate trips to a schema with serial trip keys, surrogate zone keys and valid foreign keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import VerificationError
from tripmart.functions.expressions import derive_columns
from tripmart.operators.cleaning import with_pickup_month
from tripmart.operators.combining import (
    MAX_BROADCAST_IDS,
    materialize_lookup,
    find_duplicate_ids,
    deduplicate_rows,
)
from tripmart.operators.months import monthly_counts
from tripmart.operators.star import Star
from tripmart.plans.dimensions import SeedMode, assign_location_keys, seed_dimension
from tripmart.quality.warehouse_checks import (
    FOREIGN_KEYS,
    constraint_violations,
    with_key_matches,
)
from tripmart.schemas import (
    DIM_LOCATION,
    KEYED_TRIPS,
    LOCATION_REGISTRY,
    UNMIGRATED_TRIPS,
    TableSpec,
)
from tripmart.session import run_in_parallel, new_scratch_path
from tripmart.warehouse import Warehouse

MIGRATED = "migrated"
# Constraints that can reject a trip, in order of precedence. Unknown zones get a new key instead.
_RULES = ("fk_vendor", "fk_payment_type", "fk_rate_code", "fk_pickup_date")
_ZONE_KEYS = ("pickup_location_key", "dropoff_location_key")


def migrate(source: Warehouse, destination: Warehouse) -> DataFrame:
    """Run :func:`migrate_trips` on the facts, dimensions and location registry of ``source``."""
    return migrate_trips(
        source.star(), source.table(LOCATION_REGISTRY).read(), destination
    )


def migrate_trips(star: Star, registry: DataFrame, destination: Warehouse) -> DataFrame:
    """Write each trip once, to ``keyed_trips`` or to ``unmigrated_trips`` with its violation.

    The destination is seeded from ``registry``, and missing zones are registered before their trips
    are written. Trips already in either table are skipped, so reruns are idempotent and add only
    new trips. Returns every trip's ``status`` and keys.
    """
    keyed_table = destination.table(KEYED_TRIPS)
    unmigrated_table = destination.table(UNMIGRATED_TRIPS)
    existing_ids = (
        keyed_table.read()
        .select("trip_id")
        .union(unmigrated_table.read().select("trip_id"))
    )
    steps = [
        partial(_judged, star, existing_ids),
        partial(_copy_dimensions, star, registry, destination),
    ]
    classified_trips, _ = run_in_parallel(destination.spark, steps)
    valid_trips = classified_trips.filter(F.col("status") == MIGRATED)
    invalid_trips = classified_trips.filter(F.col("status") != MIGRATED)

    if months := monthly_counts(valid_trips, keyed_table.column):
        location_ids = valid_trips.select(
            F.explode(F.array(*_ZONE_KEYS)).alias("location_id")
        ).distinct()
        assign_location_keys(destination, location_ids)
        max_trip_key = keyed_table.read().agg(F.max("trip_key")).first()[0] or 0
        new_trips = _with_surrogate_zone_keys(
            _with_trip_keys(valid_trips, max_trip_key), destination
        )
        keyed_table.replace_months(
            new_trips.unionByName(keyed_table.read(months), allowMissingColumns=True)
        )
    if not invalid_trips.isEmpty():
        unmigrated_table.replace(
            invalid_trips.unionByName(unmigrated_table.read(), allowMissingColumns=True)
        )
    _verify(destination)

    passthrough_columns = ("pickup_date_key", "fare_amount")
    status = F.lit(MIGRATED).alias("status")
    migrated_trips = keyed_table.read().select(
        "trip_id", status, "trip_key", *_ZONE_KEYS, *passthrough_columns
    )
    unmigrated_trips = unmigrated_table.read().select(
        "trip_id", "status", *passthrough_columns
    )
    return migrated_trips.unionByName(unmigrated_trips, allowMissingColumns=True)


def _copy_dimensions(star: Star, registry: DataFrame, destination: Warehouse) -> None:
    def copy_table(spec: TableSpec, df: DataFrame, mode: SeedMode) -> None:
        seed_dimension(destination.table(spec), df, spec.keys[0], mode)

    specs = (FOREIGN_KEYS[rule].dimension for rule in _RULES)
    copy_tasks = [
        partial(copy_table, spec, star.dimension(spec), SeedMode.ABSENT_KEYS)
        for spec in specs
    ]
    copy_tasks.append(
        partial(copy_table, LOCATION_REGISTRY, registry, SeedMode.IF_EMPTY)
    )
    run_in_parallel(destination.spark, copy_tasks)


def _judged(star: Star, known: DataFrame) -> DataFrame:
    """Deduplicate and validate new trips, then write to scratch files partitioned by ``status``."""
    trips = with_pickup_month(star.fact)
    if not known.isEmpty():
        trips = trips.join(known, "trip_id", "left_anti")
    joined = with_key_matches(
        deduplicate_rows(trips, find_duplicate_ids(trips, "trip_id")), star, _RULES
    )
    when_clauses = " ".join(f"WHEN {rule} IS NULL THEN '{rule}'" for rule in _RULES)
    classified_trips = derive_columns(
        joined, status=f"CASE {when_clauses} ELSE '{MIGRATED}' END"
    ).drop(*_RULES)

    scratch_path = new_scratch_path(classified_trips.sparkSession, "migration")
    classified_trips.write.parquet(scratch_path, partitionBy="status")
    return classified_trips.sparkSession.read.schema(classified_trips.schema).parquet(
        scratch_path
    )


def _with_trip_keys(trips: DataFrame, max_trip_key: int) -> DataFrame:
    """Assign serial keys by file and row index to avoid a shuffle. Requires whole Parquet files."""
    indexed_trips = trips.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    file_offsets = (
        indexed_trips.groupBy("_file")
        .count()
        .selectExpr("_file", "sum(count) OVER (ORDER BY _file) - count AS _start")
    )
    joined = indexed_trips.join(
        materialize_lookup(file_offsets, MAX_BROADCAST_IDS), "_file"
    )
    keyed_trips = derive_columns(joined, trip_key=f"{max_trip_key} + _start + _row + 1")
    return keyed_trips.drop("status", "_file", "_row", "_start")


def _with_surrogate_zone_keys(trips: DataFrame, destination: Warehouse) -> DataFrame:
    registry = destination.table(LOCATION_REGISTRY).read()
    for key in _ZONE_KEYS:
        joined = trips.join(
            registry.selectExpr(f"location_id AS {key}", "location_key"), key
        )
        trips = joined.drop(key).withColumnRenamed("location_key", key)
    return trips


def _verify(destination: Warehouse) -> None:
    trips = destination.table(KEYED_TRIPS).read()

    def read_dimension(spec: TableSpec) -> DataFrame:
        return destination.table(
            LOCATION_REGISTRY if spec == DIM_LOCATION else spec
        ).read()

    keyed_star = Star(derive_columns(trips, trip_id="trip_key"), read_dimension)
    audit = constraint_violations(keyed_star, read_dimension(DIM_LOCATION))
    if violations := dict(audit.filter("violations > 0").collect()):
        raise VerificationError(f"the migrated trips break rules: {violations}")
