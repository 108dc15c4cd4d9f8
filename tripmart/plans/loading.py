"""Fact table load jobs: monthly load, backfill, retry and reprocessing.

Only a few aggregates per month are collected to decide how to process it. Each job returns one row
per month and accepts ``transforms`` that add custom columns to the fact rows. Months are published
in batches of ``batch_months``, so completed batches are preserved if a job is interrupted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tripmart.errors import InvalidInputError, VerificationError
from tripmart.functions.expressions import inline_table, literal, aliased_columns, is_in
from tripmart.functions.numbers import exact_sum
from tripmart.operators.cleaning import Transform
from tripmart.operators.combining import union_all
from tripmart.operators.months import (
    BATCH_MONTHS,
    filter_months,
    month_batches,
    month_range,
    monthly_counts,
    collect_monthly_aggregates,
)
from tripmart.plans.dimensions import bootstrap, infer_locations
from tripmart.plans.fact_writing import (
    LoadInventory,
    MonthStats,
    publish_fact,
    replace_fact_months,
    write_fact,
)
from tripmart.plans.run_log import SUCCESS, LoggedAttempt, last_states, log_outcomes
from tripmart.plans.staging import stage_trips, staged_counts
from tripmart.schemas import LOAD_RUNS
from tripmart.session import checkpoint, run_in_parallel
from tripmart.sources.archive import (
    get_latest_archive_timestamps,
    select_snapshots,
    write_archive,
)
from tripmart.sources.records import conform_all
from tripmart.warehouse import Warehouse

logger = logging.getLogger(__name__)

_EXTRACT_TASK = "extract"
_ROW_COUNT = "count(*)"
_TOTAL_FARE = f"double({exact_sum('fare_amount')})"


def load_months(
    warehouse: Warehouse,
    deliveries: Sequence[DataFrame],
    zones: DataFrame,
    months: Iterable[int] | None = None,
    transforms: Sequence[Transform] = (),
    batch_months: int = BATCH_MONTHS,
) -> DataFrame:
    """Run the monthly job: validate, stage, archive, clean and load each delivered month.

    Months that already have fact rows are skipped, so no month is loaded twice. ``zones`` seeds the
    location dimension of a new warehouse. If the job fails, staged data is kept for inspection.
    """
    requested_months = None if months is None else set(months)
    inventory = LoadInventory(
        filter_months(conform_all(deliveries), "source_month", requested_months)
    )
    if missing_months := sorted((requested_months or set()) - inventory.stock.keys()):
        raise InvalidInputError(f"no trip file for months {missing_months}")
    inventory.require_readable()

    bootstrap(warehouse, zones)
    rows = [
        row
        for batch in month_batches(inventory.stock, batch_months)
        for row in _load_batch(warehouse, deliveries, inventory, batch, transforms)
    ]
    schema = """source_month int, raw_rows bigint, staged_rows bigint, archived_rows bigint,
                valid_rows bigint, status string, loaded_rows bigint"""
    return _summary(
        warehouse, schema, rows, fact_rows=_ROW_COUNT, fact_fare=_TOTAL_FARE
    )


def backfill(
    warehouse: Warehouse,
    deliveries: Sequence[DataFrame],
    first: int,
    last: int,
    *,
    broken: Iterable[int] = (),
    replace: bool = False,
    dry_run: bool = False,
    transforms: Sequence[Transform] = (),
    batch_months: int = BATCH_MONTHS,
) -> DataFrame:
    """Backfill the months from ``first`` to ``last``.

    A month is ``missing`` if it has no records, and ``failed`` if it has unparseable timestamps or
    is listed in ``broken``; neither blocks other months. An existing month is ``skipped`` unless
    ``replace`` is set. The rest are ``loaded``, or ``pending`` in a dry run, which writes nothing.
    Every attempt is logged, including failures, so that :func:`retry_failed` can find them.
    """
    months = month_range(first, last)
    inventory = LoadInventory(
        filter_months(conform_all(deliveries), "source_month", months)
    )
    month_stats = inventory.stock
    failures = _find_failed_months(inventory, months, broken)
    valid_months = month_stats.keys() - failures.keys()
    existing_months = warehouse.fact.months()
    months_to_load = valid_months if replace else valid_months - existing_months

    if not dry_run:
        new_month_failures = {
            month: task
            for month, task in failures.items()
            if month not in existing_months
        }
        data_failures = {
            month: task for month, task in failures.items() if task != _EXTRACT_TASK
        }
        log_outcomes(
            warehouse,
            "failed",
            new_month_failures | data_failures if replace else new_month_failures,
        )
        if skipped_months := valid_months - months_to_load:
            infer_locations(warehouse, inventory.routes(skipped_months))
        replace_fact_months(
            warehouse, inventory, months_to_load, transforms, batch_months
        )

    def get_status(month: int) -> str:
        if month in months_to_load:
            return "pending" if dry_run else "loaded"
        if month in valid_months:
            return "skipped"
        return "missing" if failures[month] == _EXTRACT_TASK else "failed"

    rows = []
    for month in months:
        raw_rows, valid_rows, _ = month_stats.get(month, MonthStats())
        loaded_rows = valid_rows if get_status(month) == "loaded" else 0
        rows.append((month, get_status(month), raw_rows, loaded_rows))
    schema = "source_month int, status string, raw_rows bigint, loaded_rows bigint"
    return _summary(warehouse, schema, rows, fact_rows=_ROW_COUNT)


def retry_failed(
    warehouse: Warehouse,
    deliveries: Sequence[DataFrame],
    transforms: Sequence[Transform] = (),
    *,
    archive: DataFrame | None = None,
    broken: Iterable[int] = (),
    batch_months: int = BATCH_MONTHS,
) -> DataFrame:
    """Reload each month whose latest attempt did not succeed, overwriting any partial load.

    Months present in the conformed ``archive`` are loaded from their latest snapshot. Each logged
    month is reported as ``kept``, ``reloaded``, ``missing`` (no records), or ``failed`` as in
    :func:`backfill`. Every attempt is logged, and a failed month does not block the others.
    """
    states = last_states(warehouse)
    retry_months = {month for month, state in states.items() if state != SUCCESS}
    records = conform_all(deliveries)
    archive_timestamps = {}
    if archive is not None:
        archive_timestamps = get_latest_archive_timestamps(archive)
        snapshots = select_snapshots(archive, archive_timestamps).drop("archived_at")
        records = records.filter(
            f"NOT {is_in('source_month', archive_timestamps)}"
        ).unionByName(snapshots)
    inventory = LoadInventory(filter_months(records, "source_month", retry_months))
    failures = _find_failed_months(
        inventory, retry_months, set(broken) - archive_timestamps.keys()
    )
    counts_before = monthly_counts(warehouse.fact.read(states), "pickup_month")

    log_outcomes(warehouse, "failed", failures)
    months_to_load = retry_months - failures.keys()
    replace_fact_months(warehouse, inventory, months_to_load, transforms, batch_months)

    actions = dict.fromkeys(months_to_load, "reloaded") | {
        month: "missing" if task == _EXTRACT_TASK else "failed"
        for month, task in failures.items()
    }
    rows = [
        (month, state, actions.get(month, "kept"), counts_before.get(month, 0))
        for month, state in states.items()
    ]
    schema = "source_month int, last_state string, action string, rows_before bigint"
    return _summary(
        warehouse, schema, rows, rows_after=_ROW_COUNT, fare_after=_TOTAL_FARE
    )


def recover_backfill(
    warehouse: Warehouse,
    deliveries: Sequence[DataFrame],
    archive: DataFrame,
    first: int,
    last: int,
) -> DataFrame:
    """Run a backfill, then retry the months logged as unsuccessful, preferring the archive.

    Returns the log entries of each ``phase``, with the month's fact row count after that phase.
    """
    log_table = warehouse.table(LOAD_RUNS)
    phases = {
        "backfill": partial(backfill, warehouse, deliveries, first, last),
        "retry": partial(retry_failed, warehouse, deliveries, archive=archive),
    }
    reports = []
    for phase, job in phases.items():
        existing_run_ids = checkpoint(log_table.read().select("run_id"))
        job()
        row_counts = (
            warehouse.fact.read()
            .groupBy(*aliased_columns(source_month="pickup_month"))
            .count()
        )
        new_entries = log_table.read().join(existing_run_ids, "run_id", "left_anti")
        report = new_entries.join(row_counts, "source_month", "left").select(
            *aliased_columns(phase=literal(phase)),
            *("source_month", "run_id", "attempt", "run_state", "last_task"),
            *aliased_columns(fact_rows="coalesce(count, 0)"),
        )
        reports.append(checkpoint(report))
    return union_all(reports)


def reprocess(
    warehouse: Warehouse,
    archive: DataFrame,
    transforms: Sequence[Transform] = (),
    batch_months: int = BATCH_MONTHS,
) -> DataFrame:
    """Overwrite each month in the conformed ``archive`` with its latest snapshot's valid records.

    Returns row counts and fare totals before and after, for every stored or archived month.
    """
    archive_timestamps = get_latest_archive_timestamps(archive)
    inventory = LoadInventory(select_snapshots(archive, archive_timestamps))
    inventory.require_readable()
    totals_before = collect_monthly_aggregates(
        warehouse.fact.read(), "pickup_month", rows=_ROW_COUNT, fare=_TOTAL_FARE
    )

    # Skip the run log: an interrupted run leaves the existing rows intact, so no retry is needed.
    replace_fact_months(
        warehouse, inventory, archive_timestamps, transforms, batch_months, logged=False
    )

    rows = [
        (*totals_before.get(month, (month, 0, 0.0)), archive_timestamps.get(month))
        for month in totals_before.keys() | archive_timestamps.keys()
    ]
    schema = "pickup_month int, rows_before bigint, fare_before double, archived_at timestamp_ntz"
    return _summary(
        warehouse, schema, rows, rows_after=_ROW_COUNT, fare_after=_TOTAL_FARE
    ).select(
        "pickup_month",
        "archived_at",
        "rows_before",
        "rows_after",
        "fare_before",
        "fare_after",
    )


def _load_batch(
    warehouse: Warehouse,
    deliveries: Sequence[DataFrame],
    inventory: LoadInventory,
    months: Sequence[int],
    transforms: Sequence[Transform],
) -> list[tuple]:
    """Run the monthly job for one batch of months and return their summary rows."""
    deliveries = [
        filter_months(delivery, "source_month", months) for delivery in deliveries
    ]
    month_stats = inventory.stock_of(months)
    new_month_stats = inventory.stock_of(month_stats.keys() - warehouse.fact.months())

    # These steps read only the landed records, so they can run in parallel. New months are
    # published last, after every step has succeeded.
    with LoggedAttempt(warehouse, new_month_stats) as attempt:
        fact_load, staging_loads, archived_by_month, _ = run_in_parallel(
            warehouse.spark,
            [
                partial(
                    write_fact,
                    warehouse,
                    inventory.records,
                    new_month_stats,
                    transforms,
                ),
                partial(stage_trips, warehouse, deliveries),
                partial(_archive_if_possible, warehouse, deliveries),
                partial(infer_locations, warehouse, inventory.routes(months)),
            ],
        )
        attempt.task = "verify"
        staged_by_month = staged_counts(warehouse, months)
        if staged_by_month != {
            month: stats.raw_rows for month, stats in month_stats.items()
        }:
            raise VerificationError(
                f"staging holds {staged_by_month} records, but {month_stats} were delivered"
            )
        publish_fact(warehouse, fact_load, new_month_stats)

    for table in warehouse.staging_tables():
        table.drop_months(months)
    for load in staging_loads:
        load.remove()

    rows = []
    for month, (raw_rows, valid_rows, _) in month_stats.items():
        outcome = ("loaded", valid_rows) if month in new_month_stats else ("skipped", 0)
        rows.append(
            (
                month,
                raw_rows,
                staged_by_month[month],
                archived_by_month.get(month, 0),
                valid_rows,
                *outcome,
            )
        )
    return rows


def _find_failed_months(
    inventory: LoadInventory, months: Iterable[int], broken: Iterable[int]
) -> dict[int, str]:
    """Map each month that cannot be loaded to the task at which its load fails."""
    return (
        {month: _EXTRACT_TASK for month in months if month not in inventory.stock}
        | dict.fromkeys(inventory.unreadable, "load_dwh")
        | dict.fromkeys(set(broken).intersection(months), "validate")
    )


def _archive_if_possible(
    warehouse: Warehouse, deliveries: Sequence[DataFrame]
) -> dict[int, int]:
    try:
        return write_archive(deliveries, warehouse.archive_folder)
    except Exception:
        logger.warning(
            "archiving failed; the load goes on without a copy", exc_info=True
        )
        return {}


def _summary(
    warehouse: Warehouse, schema: str, rows: list[tuple], **agg_exprs: str
) -> DataFrame:
    """Join ``rows``, whose first field is the month, to monthly aggregates of the fact table."""
    summary = inline_table(warehouse.spark, schema, rows)
    month_column = summary.columns[0]
    trips = warehouse.fact.read(row[0] for row in rows).withColumnRenamed(
        "pickup_month", month_column
    )
    aggregates = trips.groupBy(month_column).agg(*aliased_columns(**agg_exprs))
    return (
        summary.join(aggregates, month_column, "left")
        .fillna(0, list(agg_exprs))
        .orderBy(month_column)
    )
