"""Steps shared by all batch loads: collect statistics, write, verify and publish."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmart.errors import InvalidInputError
from tripmart.folders import RunOwnedFolder
from tripmart.functions.expressions import aliased_columns
from tripmart.operators.cleaning import (
    IS_VALID,
    Transform,
    build_fact_wide,
    map_location_keys,
)
from tripmart.operators.months import (
    BATCH_MONTHS,
    filter_months,
    month_batches,
    collect_monthly_aggregates,
)
from tripmart.plans.dimensions import infer_locations
from tripmart.plans.run_log import LoggedAttempt
from tripmart.session import checkpoint, wide_row_codegen, run_in_parallel
from tripmart.warehouse import Warehouse


class MonthStats(NamedTuple):
    """Row counts for one source month."""

    raw_rows: int = 0
    valid_rows: int = 0
    unreadable_rows: int = 0


StatsByMonth = Mapping[int, MonthStats]


class LoadInventory:
    """Conformed ``records`` and the statistics a job needs before writing them.

    A single scan of the validation columns yields each month's row counts (``stock``) and routes.
    """

    def __init__(self, records: DataFrame):
        count_exprs = {
            "raw_rows": "count(*)",
            "valid_rows": f"count_if({IS_VALID})",
            "unreadable_rows": "count_if(bad_timestamp)",
        }
        keys = ("source_month", "pickup_location_key", "dropoff_location_key")
        self.records = records
        self._cells = checkpoint(
            map_location_keys(records)
            .groupBy(*keys)
            .agg(*aliased_columns(**count_exprs))
        )
        totals = collect_monthly_aggregates(
            self._cells,
            "source_month",
            **{name: f"sum({name})" for name in count_exprs},
        )
        self.stock: StatsByMonth = {
            month: MonthStats(*row[1:]) for month, row in sorted(totals.items())
        }

    @property
    def unreadable(self) -> set[int]:
        """The months that contain unparseable timestamps."""
        return {month for month, stats in self.stock.items() if stats.unreadable_rows}

    def require_readable(self) -> None:
        """Raise ``InvalidInputError`` if any month contains unparseable timestamps."""
        if self.unreadable:
            raise InvalidInputError(
                f"unreadable timestamps in months {sorted(self.unreadable)}"
            )

    def stock_of(self, months: Iterable[int]) -> StatsByMonth:
        """Return the row counts for ``months`` in chronological order."""
        return {month: self.stock[month] for month in sorted(months)}

    def routes(self, months: Iterable[int] | None = None) -> DataFrame:
        """Return the pickup and dropoff location key pairs of the valid records in ``months``."""
        return filter_months(
            self._cells.filter("valid_rows > 0"), "source_month", months
        )


def write_fact(
    warehouse: Warehouse,
    records: DataFrame,
    stock: StatsByMonth,
    transforms: Sequence[Transform] = (),
) -> RunOwnedFolder:
    """Clean the records for the months in ``stock`` and write them as an unpublished fact load."""
    batch_records = filter_months(records, "source_month", stock)
    with wide_row_codegen(batch_records.sparkSession):
        return warehouse.fact.write(
            build_fact_wide(batch_records, transforms=transforms)
        )


def publish_fact(
    warehouse: Warehouse, load_dir: RunOwnedFolder, stock: StatsByMonth
) -> None:
    """Replace the months in ``stock`` with a load, provided it matches their valid row counts."""
    expected_counts = {month: stats.valid_rows for month, stats in stock.items()}
    warehouse.fact.publish(load_dir, months=stock, expected=expected_counts)


def replace_fact_months(
    warehouse: Warehouse,
    inventory: LoadInventory,
    months: Iterable[int],
    transforms: Sequence[Transform] = (),
    batch_months: int = BATCH_MONTHS,
    logged: bool = True,
) -> None:
    """Overwrite the fact partitions for ``months``, adding missing zones before publishing trips.

    Months are written and published ``batch_months`` at a time, so completed batches survive an
    interruption.
    """
    for batch in month_batches(months, batch_months):
        batch_stats = inventory.stock_of(batch)
        with LoggedAttempt(warehouse, batch if logged else ()):
            write_batch = partial(
                write_fact, warehouse, inventory.records, batch_stats, transforms
            )
            add_zones = partial(infer_locations, warehouse, inventory.routes(batch))
            load_dir, _ = run_in_parallel(warehouse.spark, [write_batch, add_zones])
            publish_fact(warehouse, load_dir, batch_stats)
