"""Helpers for monthly partitions, the unit in which trips are delivered, stored and overwritten."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame, Row

from tripmart.errors import InvalidInputError
from tripmart.functions.expressions import aliased_columns, is_in

# The number of possible yyyyMM keys, which bounds every list of months.
MAX_MONTHS = 9999 * 12

# Default number of months per write batch; an interrupted job loses at most one batch of work.
BATCH_MONTHS = 12


def month_range(first: int, last: int) -> list[int]:
    """Return the yyyyMM month keys from ``first`` to ``last`` inclusive."""
    for month in (first, last):
        if not 1 <= month % 100 <= 12:
            raise ValueError(f"{month} is not a month written yyyyMM")
    return [month for month in range(first, last + 1) if 1 <= month % 100 <= 12]


def month_batches(months: Iterable[int], size: int) -> list[tuple[int, ...]]:
    """Split the months into chronological batches of up to ``size``."""
    return list(batched(sorted(months), size))


def filter_months(
    rows: DataFrame, column: str, months: Iterable[int] | None
) -> DataFrame:
    """Filter to ``months``, or keep all rows if ``None``. The filter is pushed down to the scan."""
    return rows if months is None else rows.filter(is_in(column, sorted(months)))


def collect_monthly_aggregates(
    rows: DataFrame, column: str, /, **aggregates: str
) -> dict[int, Row]:
    """Collect one row of aggregates per month to the driver, so a job can decide what to write."""
    monthly_stats = (
        rows.groupBy(column).agg(*aliased_columns(**aggregates)).take(MAX_MONTHS + 1)
    )
    if len(monthly_stats) > MAX_MONTHS:
        raise InvalidInputError(
            f"{column} has more distinct values than there are months"
        )
    return {row[column]: row for row in monthly_stats}


def monthly_counts(rows: DataFrame, column: str) -> dict[int, int]:
    """Return the row count of each non-empty month."""
    monthly_stats = collect_monthly_aggregates(rows, column, records="count(*)")
    return {month: row.records for month, row in monthly_stats.items()}


def repartition_by_month(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance shuffled rows by month into file-sized partitions, splitting large months."""
    return rows.hint("rebalance", column)
