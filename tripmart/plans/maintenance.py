"""Warehouse maintenance: quarantine, deduplication after replayed inserts, and resets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from tripmart.errors import VerificationError
from tripmart.functions.expressions import inline_table, aliased_columns
from tripmart.functions.numbers import to_hundredths
from tripmart.operators.cleaning import filter_rejected_trips
from tripmart.operators.combining import find_duplicate_ids, union_all, deduplicate_rows
from tripmart.operators.months import (
    BATCH_MONTHS,
    month_batches,
    monthly_counts,
    collect_monthly_aggregates,
)
from tripmart.plans.run_log import log_outcomes
from tripmart.plans.staging import staged_counts
from tripmart.quality.warehouse_checks import fact_coverage
from tripmart.schemas import DIM_LOCATION, FACT_TRIPS, QUARANTINE
from tripmart.warehouse import Warehouse

_AUDIT_SCHEMA = """object_name string, action string, rows_before bigint, rows_after bigint,
            min_date int, max_date int"""


def quarantine_rejects(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Quarantine and return the raw records rejected by cleaning, with all columns and the reason.

    Each input month's quarantine partition is replaced, so a corrected file clears its old rejects.
    """
    table = warehouse.table(QUARANTINE)
    months = monthly_counts(records, table.column)
    table.replace_months(filter_rejected_trips(records), months)
    return table.read(months)


def remove_replayed_trips(
    warehouse: Warehouse, batch_months: int = BATCH_MONTHS
) -> DataFrame:
    """Deduplicate the fact table by ``trip_id``, rewriting only the months with duplicates.

    All ids are shuffled once to find duplicates; rows with unique ids then go directly to the
    writer. A rewritten month is published only if it has exactly one row per trip, so an
    interruption never loses data. Returns counts per month.
    """
    fact = warehouse.fact
    duplicate_ids = find_duplicate_ids(fact.read(), "trip_id")
    fare_cents = to_hundredths("fare_amount")

    def collect_duplicate_stats() -> dict[int, Row]:
        trip_stats = (
            fact.read()
            .join(duplicate_ids, "trip_id", "left_semi")
            .groupBy("trip_id")
            .agg(
                *aliased_columns(
                    pickup_month="min(pickup_month)",
                    last_month="max(pickup_month)",
                    extra_rows="count(*) - 1",
                    extra_fare=f"sum({fare_cents}) - max({fare_cents})",
                )
            )
        )
        return collect_monthly_aggregates(
            trip_stats.filter("extra_rows > 0"),
            "pickup_month",
            rows="sum(extra_rows)",
            fare="sum(extra_fare) / 100",
            scattered="count_if(last_month <> pickup_month)",
        )

    counts_before = monthly_counts(fact.read(), "pickup_month")
    duplicate_stats = collect_duplicate_stats()
    if any(stats.scattered for stats in duplicate_stats.values()):
        raise VerificationError(
            "rows of different months share a trip_id, so they are not copies"
        )
    for batch in month_batches(duplicate_stats, batch_months):
        expected_counts = {
            month: counts_before[month] - duplicate_stats[month].rows for month in batch
        }
        fact.replace_months(
            deduplicate_rows(fact.read(batch), duplicate_ids), expected=expected_counts
        )
    if collect_duplicate_stats():
        raise VerificationError("trip_id is still not unique after the repair")

    schema = "pickup_month int, rows_before bigint, fare_removed double"
    rows = [
        (m, count, duplicate_stats[m].fare if m in duplicate_stats else 0.0)
        for m, count in counts_before.items()
    ]
    counts_after = (
        fact.read().groupBy("pickup_month").agg(*aliased_columns(rows_after="count(*)"))
    )
    return (
        inline_table(warehouse.spark, schema, rows)
        .join(counts_after, "pickup_month")
        .selectExpr(
            "pickup_month",
            "rows_before",
            "rows_after",
            "rows_before - rows_after AS rows_removed",
            "fare_removed",
        )
        .orderBy("pickup_month")
    )


def purge_staging(
    warehouse: Warehouse, months: Iterable[int] | None = None
) -> DataFrame:
    """Drop the given months from staging (all by default). Returns one audit row per month."""
    counts_before = staged_counts(warehouse, months)
    for table in warehouse.staging_tables():
        table.drop_months(counts_before)
    if remaining_counts := staged_counts(warehouse, counts_before):
        raise VerificationError(f"staging still holds {remaining_counts} records")
    rows = [
        (f"staging_{m}", "dropped", counts_before[m], 0, None, None)
        for m in sorted(counts_before)
    ]
    return inline_table(warehouse.spark, _AUDIT_SCHEMA, rows)


def reset_fact(warehouse: Warehouse) -> DataFrame:
    """Truncate the fact table, keeping its definition. Returns one audit row.

    The dropped months are logged as ``queued``, and the table's streaming progress is reset.
    """
    fact = warehouse.fact
    coverage = fact_coverage(warehouse.star()).first()
    warehouse.forget_progress(FACT_TRIPS)
    log_outcomes(warehouse, "queued", dict.fromkeys(fact.months(), "reset"))
    fact.drop_months(fact.months())
    if remaining_rows := fact.read().count():
        raise VerificationError(f"the fact table still holds {remaining_rows} rows")
    action = "emptied" if coverage.records else "kept"
    row = (
        FACT_TRIPS.name,
        action,
        coverage.records,
        remaining_rows,
        coverage.min_date,
        coverage.max_date,
    )
    return inline_table(warehouse.spark, _AUDIT_SCHEMA, [row])


def reset_warehouse(
    warehouse: Warehouse, staged_months: Iterable[int] | None = None
) -> DataFrame:
    """Purge staging and truncate the fact table for a fresh backfill, keeping the dimensions."""
    zones_before = warehouse.locations.read().count()
    audits = [purge_staging(warehouse, staged_months), reset_fact(warehouse)]
    zone_audit = (
        DIM_LOCATION.name,
        "kept",
        zones_before,
        warehouse.locations.read().count(),
        None,
        None,
    )
    return union_all(
        [*audits, inline_table(warehouse.spark, _AUDIT_SCHEMA, [zone_audit])]
    )
