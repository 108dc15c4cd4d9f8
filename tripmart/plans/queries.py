"""Run warehouse jobs on an isolated copy of a dataset directory.

Each function builds a scratch warehouse from the dataset's tables, runs one job on it and returns
the job's report. The source dataset is never modified, so this is a safe way to try out a job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators import cleaning
from tripmart.operators.combining import flag_new, union_all
from tripmart.operators.locations import dim_location, used_location_ids
from tripmart.plans import (
    daily_summary,
    dimensions,
    late_trips,
    loading,
    maintenance,
    migration,
    staging,
)
from tripmart.plans.dimensions import SeedMode
from tripmart.plans.fact_writing import LoadInventory, publish_fact, write_fact
from tripmart.quality.column_profiles import profile_columns
from tripmart.quality.warehouse_checks import table_row_counts
from tripmart.session import checkpoint, run_in_parallel, new_scratch_path
from tripmart.sources.archive import read_archive, write_archive
from tripmart.sources.dataset import Dataset
from tripmart.sources.records import conform
from tripmart.sources.zone_csv import deduplicate_zones, parse_zone_lines
from tripmart.warehouse import Warehouse


def monthly_load(
    spark: SparkSession, data_dir: str, months: Sequence[int] | None = None
) -> DataFrame:
    """Validate, stage, archive, clean and load the given landed months (all by default)."""
    dataset = Dataset(spark, data_dir)
    deliveries = [dataset.table("trip_records")]
    return loading.load_months(
        _copy_to_scratch_warehouse(dataset), deliveries, dataset.zones(), months
    )


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    first: int = 201801,
    last: int = 202512,
    dry_run: bool = False,
) -> DataFrame:
    """Backfill a range of months from the landed files of both layouts."""
    dataset = Dataset(spark, data_dir)
    return loading.backfill(
        _copy_to_scratch_warehouse(dataset),
        dataset.deliveries(),
        first,
        last,
        dry_run=dry_run,
    )


def retry_failed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the months whose latest logged attempt did not succeed."""
    dataset = Dataset(spark, data_dir)
    warehouse = _copy_to_scratch_warehouse(dataset, zones=False)
    warehouse.table(schemas.LOAD_RUNS).replace(dataset.table("load_runs"))
    return loading.retry_failed(warehouse, [dataset.table("trip_records")])


def recover_backfill(
    spark: SparkSession, data_dir: str, first: int = 201801, last: int = 202512
) -> DataFrame:
    """Backfill a range, retry unsuccessful months from the archive, and return all attempts."""
    dataset = Dataset(spark, data_dir)
    warehouse = _copy_to_scratch_warehouse(dataset)
    warehouse.table(schemas.LOAD_RUNS).replace(dataset.table("load_runs"))
    archive = conform(dataset.table("archived_trip_records"), keep=["archived_at"])
    return loading.recover_backfill(
        warehouse, dataset.deliveries(), archive, first, last
    )


def load_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed months, then add late-arriving trips from later months' files."""
    dataset = Dataset(spark, data_dir)
    return late_trips.load_late_trips(
        _load_scratch_warehouse(dataset), [dataset.table("trip_records")]
    )


def migrate_to_keyed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored trips to serial and surrogate keys, and return each trip's status."""
    dataset = Dataset(spark, data_dir)
    destination = Warehouse.scratch(spark)
    return migration.migrate_trips(
        dataset.star(), dataset.table("location_registry"), destination
    )


def reprocess_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the archived months from their latest snapshots."""
    dataset = Dataset(spark, data_dir)
    archive = conform(dataset.table("archived_trip_records"), keep=["archived_at"])
    return loading.reprocess(_copy_to_scratch_warehouse(dataset, zones=False), archive)


def remove_replayed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table by trip id."""
    return maintenance.remove_replayed_trips(
        _copy_to_scratch_warehouse(Dataset(spark, data_dir), zones=False)
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse populated with the dataset's facts, zones and staged records."""
    dataset = Dataset(spark, data_dir)
    return maintenance.reset_warehouse(_copy_to_scratch_warehouse(dataset, staged=True))


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed records of both layouts unchanged, and return staged counts per month."""
    warehouse = Warehouse.scratch(spark)
    staging.stage_trips(warehouse, Dataset(spark, data_dir).deliveries())
    staged = union_all(
        df.select("source_month") for df in staging.read_staged(warehouse)
    )
    return staged.groupBy("source_month").agg(F.count("*").alias("staged_rows"))


def profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed records of both layouts, and profile every staged column by month."""
    warehouse = Warehouse.scratch(spark)
    staging.stage_trips(warehouse, Dataset(spark, data_dir).deliveries())
    return profile_columns(staging.read_staged(warehouse))


def archive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed records to a compressed archive, and count its rows by layout and month."""
    archive_path = new_scratch_path(spark, "archive")
    write_archive(Dataset(spark, data_dir).deliveries(), archive_path)
    archived = read_archive(spark, archive_path)
    return archived.groupBy("layout", "source_month").agg(
        F.count("*").alias("archived_rows")
    )


def build_fact_wide(
    spark: SparkSession, data_dir: str, transforms: Sequence[cleaning.Transform] = ()
) -> DataFrame:
    """Write all valid landed records as a fact table, verify it and read it back."""
    return _load_scratch_warehouse(Dataset(spark, data_dir), transforms).fact.read()


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed records rejected by cleaning, and return them with their reasons."""
    records = Dataset(spark, data_dir).table("trip_records")
    rejects = maintenance.quarantine_rejects(Warehouse.scratch(spark), records)
    return rejects.select(*schemas.LINEAGE_COLUMNS, "reason")


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored trips by day and zone, then merge in the landed months."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    daily_summary.build_daily_summary(warehouse, dataset.fact())
    daily_summary.merge_daily_summary(warehouse, dataset.records())
    return daily_summary.read_daily_summary(warehouse)


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new star schema, rerun the bootstrap, and return row counts after each run."""
    zones = Dataset(spark, data_dir).zones()
    warehouse = Warehouse.scratch(spark)

    def bootstrap_and_count(count_column: str) -> DataFrame:
        dimensions.bootstrap(warehouse, zones)
        counts = table_row_counts(warehouse.star(), schemas.DIMENSIONS)
        return counts.withColumnRenamed("records", count_column)

    return checkpoint(bootstrap_and_count("row_count")).join(
        bootstrap_and_count("rerun_count"), "table_name"
    )


def infer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension with inferred members for unknown zones in valid trips."""
    dataset = Dataset(spark, data_dir)
    warehouse = _copy_to_scratch_warehouse(dataset, fact=False)
    dimensions.infer_locations(warehouse, cleaning.valid_routes(dataset.records()))
    locations = warehouse.locations.read()
    members = locations.select("location_key", "zone_name", "borough", "is_airport")
    return flag_new(
        members, dim_location(dataset.zones()), ["location_key"], "inferred"
    )


def update_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the supplementary zone file, and return each changed zone with its pickup count."""
    dataset = Dataset(spark, data_dir)
    warehouse = _copy_to_scratch_warehouse(dataset, fact=False)
    zone_updates = deduplicate_zones(parse_zone_lines(dataset.table("zone_file_lines")))
    dimensions.update_zones(warehouse, zone_updates)

    zones_before = dim_location(dataset.zones())
    changed_zones = warehouse.locations.read().subtract(zones_before)
    zone_attributes = changed_zones.select(
        "location_key", "zone_name", "borough", "service_zone"
    )
    pickup_counts = (
        dataset.fact()
        .groupBy(F.col("pickup_location_key").alias("location_key"))
        .count()
    )
    flagged_zones = flag_new(zone_attributes, zones_before, ["location_key"], "added")
    return flagged_zones.join(
        pickup_counts.toDF("location_key", "pickups"), "location_key", "left"
    ).fillna(0)


def assign_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location registry with a surrogate key for every zone id in the landed records."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    registry = warehouse.table(schemas.LOCATION_REGISTRY)
    registry_before = dataset.table("location_registry")
    registry.replace(registry_before)
    location_ids = used_location_ids(
        dataset.table("trip_records"), "pulocationid", "dolocationid"
    )
    dimensions.assign_location_keys(warehouse, location_ids)
    members = registry.read().select(
        "location_id", "location_key", "zone_name", "borough"
    )
    return flag_new(members, registry_before, ["location_id"], "created")


def borough_to_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension with borough names replaced by county names."""
    dataset = Dataset(spark, data_dir)
    warehouse = _copy_to_scratch_warehouse(dataset, fact=False)
    dimensions.borough_to_county(warehouse, dataset.table("borough_counties"))
    old_boroughs = dataset.zones().selectExpr(
        "location_id AS location_key", "borough AS old_borough"
    )
    return (
        warehouse.locations.read()
        .join(old_boroughs, "location_key")
        .selectExpr(
            "location_key",
            "zone_name",
            "borough",
            "borough IS DISTINCT FROM old_borough AS changed",
        )
    )


def seed_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location registry after seeding it from the zone list, once per seed mode."""
    dataset = Dataset(spark, data_dir)
    columns = ["location_id", "zone_name", "borough"]
    registry_before = dataset.table("location_registry")
    seed_zones = dataset.zones().select(columns)

    def seed_with_mode(mode: SeedMode) -> DataFrame:
        warehouse = Warehouse.scratch(spark)
        registry = warehouse.table(schemas.LOCATION_REGISTRY)
        registry.replace(registry_before)
        dimensions.seed_registry(warehouse, seed_zones, mode)
        members = flag_new(registry.read(), registry_before, ["location_id"], "added")
        return members.select(F.lit(mode.value).alias("seed_mode"), *columns, "added")

    return union_all(
        run_in_parallel(spark, [partial(seed_with_mode, mode) for mode in SeedMode])
    )


def _load_scratch_warehouse(
    dataset: Dataset, transforms: Sequence[cleaning.Transform] = ()
) -> Warehouse:
    """Create a scratch warehouse and load the valid landed records into its fact table."""
    warehouse = Warehouse.scratch(dataset.spark)
    inventory = LoadInventory(dataset.records())
    load = write_fact(warehouse, inventory.records, inventory.stock, transforms)
    publish_fact(warehouse, load, inventory.stock)
    return warehouse


def _copy_to_scratch_warehouse(
    dataset: Dataset, *, fact: bool = True, zones: bool = True, staged: bool = False
) -> Warehouse:
    """Create a scratch warehouse with unmodified copies of the selected dataset tables."""
    warehouse = Warehouse.scratch(dataset.spark)
    copy_tasks = []
    if fact:
        copy_tasks.append(lambda: warehouse.import_fact(dataset.fact()))
    if zones:
        copy_tasks.append(
            lambda: warehouse.locations.replace(dim_location(dataset.zones()))
        )
    if staged:
        copy_tasks.append(
            lambda: staging.stage_trips(warehouse, [dataset.table("trip_records")])
        )
    run_in_parallel(dataset.spark, copy_tasks)
    return warehouse
