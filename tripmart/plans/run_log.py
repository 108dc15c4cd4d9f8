"""Run log of load attempts, used on restart to determine which months to reload."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from tripmart.folders import utc_now
from tripmart.functions.expressions import inline_table
from tripmart.operators.months import collect_monthly_aggregates
from tripmart.schemas import LOAD_RUNS
from tripmart.warehouse import Warehouse

SUCCESS = "success"


def last_states(warehouse: Warehouse) -> dict[int, str]:
    """Return the state of the latest attempt for each logged month."""
    runs = warehouse.table(LOAD_RUNS).read()
    latest_runs = collect_monthly_aggregates(
        runs, "source_month", state="max_by(run_state, run_id)"
    )
    return {month: row.state for month, row in latest_runs.items()}


def log_outcomes(
    warehouse: Warehouse, state: str, task_by_month: Mapping[int, str]
) -> None:
    """Log a finished attempt for each month in ``task_by_month``, with the last task it reached."""
    now = utc_now()
    attempt_ids = _next_attempt_ids(warehouse, sorted(task_by_month))
    _write_entries(
        warehouse,
        [(*entry, state, task_by_month[entry[1]], now, now) for entry in attempt_ids],
    )


class LoggedAttempt:
    """Context manager that logs a load attempt for the given months.

    The attempt is logged as ``running`` on entry, so a killed job is still recorded, and updated to
    ``success`` or ``failed`` on exit. Set ``task`` to record progress within the block.
    """

    def __init__(self, warehouse: Warehouse, months: Iterable[int]):
        self.task = "write"
        self._warehouse = warehouse
        self._numbers = _next_attempt_ids(warehouse, sorted(months))
        self._started_at = utc_now()

    def __enter__(self) -> LoggedAttempt:
        self._record("running", ended_at=None)
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self.task = "end"
        self._record("failed" if exc_type else SUCCESS, ended_at=utc_now())

    def _record(self, state: str, ended_at: datetime | None) -> None:
        outcome = (state, self.task, self._started_at, ended_at)
        _write_entries(self._warehouse, [(*entry, *outcome) for entry in self._numbers])


def _next_attempt_ids(
    warehouse: Warehouse, months: list[int]
) -> list[tuple[int, int, int]]:
    """Return the next ``(run_id, month, attempt)`` for each month, based on the existing log."""
    if not months:
        return []
    runs = warehouse.table(LOAD_RUNS).read()
    latest_runs = collect_monthly_aggregates(
        runs, "source_month", run_id="max(run_id)", attempt="max(attempt)"
    )
    next_run_id = max((row.run_id for row in latest_runs.values()), default=0) + 1
    return [
        (run_id, month, latest_runs[month].attempt + 1 if month in latest_runs else 1)
        for run_id, month in enumerate(months, next_run_id)
    ]


def _write_entries(warehouse: Warehouse, entries: list[tuple]) -> None:
    """Atomically replace the tail of the log with ``entries``, preserving earlier run ids."""
    if entries:
        log_table = warehouse.table(LOAD_RUNS)
        previous_entries = log_table.read().filter(f"run_id < {entries[0][0]}")
        new_entries = inline_table(log_table.spark, LOAD_RUNS.schema, entries)
        log_table.replace(previous_entries.unionByName(new_entries).coalesce(1))
