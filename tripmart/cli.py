"""Load, maintain and query a taxi trip warehouse."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.errors import InvalidInputError
from tripmart.models import anomalies, demand, quotes, zone_types
from tripmart.network import catchments, centrality, travel_times
from tripmart.operators.months import BATCH_MONTHS, month_range
from tripmart.operators.star import Star
from tripmart.plans import (
    daily_summary,
    dimensions,
    late_trips,
    loading,
    maintenance,
    migration,
)
from tripmart.plans.staging import read_staged, stage_trips
from tripmart.quality import delivery_checks, warehouse_checks
from tripmart.quality.column_profiles import profile_columns
from tripmart.reports import (
    estimates,
    fleet,
    geography,
    management,
    revenue,
    segments,
    trends,
    views,
)
from tripmart.reports.export import FORMATS, export_report
from tripmart.schemas import DAILY_SUMMARY, LOCATION_REGISTRY
from tripmart.session import build_session
from tripmart.sources import records
from tripmart.sources.archive import read_archived_deliveries, read_archive
from tripmart.sources.landing import Landing, read_landing, run_on_landing
from tripmart.sources.zone_csv import read_zone_lookup
from tripmart.streaming import totals
from tripmart.streaming.ingest import ingest_trips
from tripmart.streaming.landing import LandingFeed
from tripmart.warehouse import Warehouse

_REPORT_MODULES = (
    *(
        management,
        trends,
        geography,
        segments,
        revenue,
        fleet,
        estimates,
        warehouse_checks,
    ),
    *(centrality, travel_times, catchments, quotes, demand, zone_types, anomalies),
)


def _requires_only_star(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["star"]


REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and _requires_only_star(function)
} | {name: getattr(views, name) for name in views.VIEWS}


def bootstrap(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Create the star schema and seed its dimensions."""
    dimensions.bootstrap(warehouse, _resolve_zones(warehouse, args))
    return warehouse_checks.table_row_counts(warehouse.star())


def profile(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Validate landed files and show their sizes, columns and pickup ranges."""
    return records.profile(_read_landing_batches(warehouse, args)).orderBy(
        "source_file"
    )


def load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Validate, stage, archive and load landed months, skipping those already loaded."""
    batches = _read_landing_batches(warehouse, args)
    zones_df = _resolve_zones(warehouse, args)
    return loading.load_months(
        warehouse, batches, zones_df, batch_months=args.batch_months
    )


def stage(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Stage landed months unchanged and profile each column."""
    stage_trips(warehouse, _read_landing_batches(warehouse, args))
    profiles_df = profile_columns(read_staged(warehouse, args.months))
    return profiles_df.orderBy("column_name", "source_month")


def load_late(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load late-arriving trips from later months' files into their pickup month."""
    return late_trips.load_late_trips(
        warehouse, read_landing(warehouse.spark, args.landing)
    )


def backfill(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Backfill a range of months, skipping those with missing or invalid files."""
    months = month_range(args.first, args.last)
    if not args.dry_run:
        dimensions.bootstrap(warehouse, _resolve_zones(warehouse, args))

    def run_backfill(landing: Landing) -> DataFrame:
        return loading.backfill(
            warehouse,
            landing.deliveries,
            args.first,
            args.last,
            broken=landing.broken,
            replace=args.replace,
            dry_run=args.dry_run,
            batch_months=args.batch_months,
        )

    return run_on_landing(warehouse.spark, args.landing, run_backfill, months)


def retry(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Reload the months whose latest attempt did not succeed."""
    archive = (
        read_archive(warehouse.spark, warehouse.archive_folder)
        if args.from_archive
        else None
    )

    def run_retry(landing: Landing) -> DataFrame:
        return loading.retry_failed(
            warehouse,
            landing.deliveries,
            archive=archive,
            broken=landing.broken,
            batch_months=args.batch_months,
        )

    return run_on_landing(warehouse.spark, args.landing, run_retry)


def reprocess(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Reload months from their latest archived copies."""
    archive = read_archive(warehouse.spark, warehouse.archive_folder, args.months)
    return loading.reprocess(warehouse, archive, batch_months=args.batch_months)


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Stream landed files into the fact table or a running aggregate."""
    feed = LandingFeed(warehouse.spark, args.landing)
    zones_df = _resolve_zones(warehouse, args)
    match args.into:
        case "fact_trips":
            dimensions.bootstrap(warehouse, zones_df)
            query = ingest_trips(warehouse, feed, args.every)
        case "zone_demand":
            query = totals.track_zone_demand(warehouse, feed, args.every)
        case "borough_revenue":
            query = totals.track_borough_revenue(warehouse, feed, zones_df, args.every)
        case _:
            query = totals.track_file_quality(warehouse, feed, args.every)
    query.awaitTermination()


def quarantine(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Quarantine landed records that fail validation and count them by reason."""
    rejected_df = maintenance.quarantine_rejects(
        warehouse, _read_raw_records(warehouse, args)
    )
    return (
        rejected_df.groupBy("source_month", "reason")
        .count()
        .orderBy("source_month", "reason")
    )


def reconcile(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Reconcile landed months against the fact table."""
    fact_df = warehouse.fact.read(args.months)
    return delivery_checks.reconcile_loads(_records(warehouse, args), fact_df).orderBy(
        "load_month"
    )


def compare_copies(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compare landed months with their archived copies."""
    copies = read_archived_deliveries(
        warehouse.spark, warehouse.archive_folder, args.months
    )
    archive_df = records.union_raw_deliveries(copies, keep=["archived_at"])
    diff_df = delivery_checks.compare_file_copies(
        archive_df, _read_raw_records(warehouse, args)
    )
    return diff_df.orderBy("source_month", "archived_at")


def repeats(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List duplicate records in the landed files."""
    duplicates_df = delivery_checks.repeated_records(_read_raw_records(warehouse, args))
    return duplicates_df.orderBy("first_file", "first_row")


def reversals(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Match landed negative fares to the trips they reverse."""
    reversals_df = delivery_checks.fare_reversals(_read_raw_records(warehouse, args))
    return reversals_df.orderBy("reversal_file", "reversal_row")


def overstated(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show how much of each landed month's fare revenue was reversed or duplicated."""
    return delivery_checks.overstated_revenue(
        _read_raw_records(warehouse, args)
    ).orderBy("source_month")


def migrate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Migrate trips to another warehouse with serial keys and enforced foreign keys."""
    results_df = migration.migrate(
        warehouse, Warehouse(warehouse.spark, args.destination)
    )
    return results_df.groupBy("status").count().orderBy("status")


def audit(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Count the rows that violate each declared key constraint."""
    registry_df = warehouse.table(LOCATION_REGISTRY).read()
    return warehouse_checks.constraint_violations(warehouse.star(), registry_df)


def update_zones(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Upsert new and renamed zones from a CSV into the location dimension."""
    dimensions.update_zones(
        warehouse, read_zone_lookup(warehouse.spark, args.zone_file)
    )
    return warehouse_checks.table_row_counts(warehouse.star())


def refresh_summary(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Merge landed months into the daily summary, building it first if there is none."""
    if not warehouse.table(DAILY_SUMMARY).months():
        daily_summary.build_daily_summary(warehouse, warehouse.fact.read())
    daily_summary.merge_daily_summary(warehouse, _records(warehouse, args))
    return daily_summary.read_daily_summary(warehouse).groupBy("merge_action").count()


def extend_calendar(warehouse: Warehouse, args: Namespace) -> None:
    """Add any missing dates in a range to the date dimension."""
    print(f"{dimensions.extend_dim_date(warehouse, *args.days)} days added")


def repair(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Deduplicate trips that were inserted more than once."""
    return maintenance.remove_replayed_trips(warehouse)


def purge_staging(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Drop staged months."""
    return maintenance.purge_staging(warehouse, args.months)


def reset(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Drop all staging data and truncate the fact table, keeping the dimensions."""
    return maintenance.reset_warehouse(warehouse)


def retired(warehouse: Warehouse, _: Namespace) -> None:
    """List the folders that are no longer referenced by any table."""
    for folder in warehouse.retired_folders():
        print(folder)


def publish(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Create the persistent views in the warehouse's database."""
    return views.publish_to_catalog(warehouse)


def report(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Run a report, check or model and show the result or write it as Parquet."""
    report_df = REPORTS[args.name](warehouse.star(args.unique_ids))
    return report_df.write.parquet(args.output) if args.output else report_df


def export(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Export the management report to a new timestamped folder."""
    result = export_report(
        warehouse.star(args.unique_ids), args.destination, args.format
    )
    print(result.folder)
    return result.manifest


def month(text: str) -> int:
    """Parse a YYYY-MM string into an integer yyyyMM month key."""
    parsed = datetime.strptime(text, "%Y-%m")
    return parsed.year * 100 + parsed.month


_OPTIONS = {
    "--landing": {"required": True, "help": "folder of the monthly trip files"},
    "--zones": {"help": "zone list as CSV; needed until the warehouse has locations"},
    "--months": {
        "nargs": "+",
        "type": month,
        "metavar": "YYYY-MM",
        "help": "default: all",
    },
    "--first": {"required": True, "type": month, "metavar": "YYYY-MM"},
    "--last": {"required": True, "type": month, "metavar": "YYYY-MM"},
    "--dry-run": {
        "action": "store_true",
        "help": "report what would happen, but load nothing",
    },
    "--replace": {
        "action": "store_true",
        "help": "reload stored months instead of skipping them",
    },
    "--batch-months": {
        "type": int,
        "default": BATCH_MONTHS,
        "metavar": "N",
        "help": "months that are written and published together; default: %(default)s",
    },
    "--from-archive": {
        "action": "store_true",
        "help": "prefer a month's newest archived copy",
    },
    "--into": {
        "default": "fact_trips",
        "choices": ("fact_trips", "zone_demand", "borough_revenue", "file_quality"),
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; default: run once"
    },
    "--days": {
        "required": True,
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
    "--yes": {"required": True, "action": "store_true", "help": "confirm the reset"},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--output": {"help": "new folder for the whole result"},
    "--unique-ids": {
        "action": "store_true",
        "help": "trust that no trip is stored twice; faster",
    },
    "zone_file": {"help": "zones as CSV, each id once"},
    "destination": {"help": "folder under which the result is written"},
    "--format": {"default": "parquet", "choices": sorted(FORMATS)},
}

_COMMANDS = {
    bootstrap: ("--zones",),
    profile: ("--landing", "--months"),
    stage: ("--landing", "--months"),
    load: ("--landing", "--months", "--zones", "--batch-months"),
    load_late: ("--landing",),
    backfill: (
        *("--landing", "--first", "--last"),
        *("--dry-run", "--replace", "--zones", "--batch-months"),
    ),
    retry: ("--landing", "--from-archive", "--batch-months"),
    reprocess: ("--months", "--batch-months"),
    stream: ("--landing", "--into", "--every", "--zones"),
    quarantine: ("--landing", "--months"),
    reconcile: ("--landing", "--months"),
    compare_copies: ("--landing", "--months"),
    repeats: ("--landing", "--months"),
    reversals: ("--landing", "--months"),
    overstated: ("--landing", "--months"),
    migrate: ("destination",),
    audit: (),
    update_zones: ("zone_file",),
    refresh_summary: ("--landing", "--months"),
    extend_calendar: ("--days",),
    repair: (),
    purge_staging: ("--months",),
    reset: ("--yes",),
    retired: (),
    publish: (),
    report: ("name", "--output", "--unique-ids"),
    export: ("destination", "--format", "--unique-ids"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands and their options."""
    parser = ArgumentParser(prog="tripmart", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")
    parser.add_argument(
        "--database", help="its name in the catalog; default: from the folder"
    )
    parser.add_argument(
        "--show", type=int, default=200, metavar="ROWS", help="most rows to print"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print its result and return the exit status."""
    args = build_parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    warehouse = Warehouse(
        spark or build_session(conf=settings), args.warehouse, args.database
    )
    try:
        result = args.command(warehouse, args)
    except InvalidInputError as error:
        print(f"tripmart: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.show, truncate=False)
    return 0


def _read_landing_batches(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    return read_landing(warehouse.spark, args.landing, args.months)


def _records(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return records.conform_all(_read_landing_batches(warehouse, args))


def _read_raw_records(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return records.union_raw_deliveries(_read_landing_batches(warehouse, args))


def _resolve_zones(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.zones:
        return read_zone_lookup(warehouse.spark, args.zones)
    locations_df = warehouse.locations.read().withColumnRenamed(
        "location_key", "location_id"
    )
    if locations_df.isEmpty():
        raise InvalidInputError("the warehouse has no locations yet; pass --zones")
    return locations_df
