"""Streaming source for a landing folder that tolerates mixed schemas and invalid files.

The stream only discovers files. Each micro-batch validates them, reads the valid ones with their
own schemas, and records each file's status. A rejected file is revalidated as soon as it changes.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmart.errors import InvalidInputError
from tripmart.folders import Folder
from tripmart.functions.expressions import aliased_columns
from tripmart.operators.months import monthly_counts
from tripmart.plans.run_log import LoggedAttempt, log_outcomes
from tripmart.schemas import FACT_TRIPS, TableSpec
from tripmart.sources.landing import (
    FILE_GLOB,
    LINEAGE_FROM_PATH,
    list_landing_paths,
    open_files,
    validate_files,
)
from tripmart.sources.records import conform_all
from tripmart.streaming.source import (
    BATCH_LIMIT,
    Sink,
    build_file_stream_reader,
    escape_glob,
    start_batch_query,
)
from tripmart.warehouse import Warehouse

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_ACCEPTED = "accepted"


class _FileMetadata(NamedTuple):
    month: int
    path: str
    size: int
    modified: int


class LandingFeed:
    """A feed that streams the monthly files in a folder, processing each valid file exactly once.

    A month's new files are accepted or rejected together. Rejections (``unreadable``,
    ``missing_column`` or ``bad_timestamp``) never block other months. When the target is the fact
    table, each month's outcome also goes to the run log, with any rejection reason as the last task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: Mapping[str, str] = BATCH_LIMIT
    ):
        self._folder = folder
        reader = build_file_stream_reader(spark, _FILE_SCHEMA, options).format(
            "binaryFile"
        )
        files_df = reader.load(f"{escape_glob(folder)}/{FILE_GLOB}")
        # Spark emits each path only once. A heartbeat per trigger lets a batch detect corrected files.
        heartbeat_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        arrivals_df = files_df.select(
            *aliased_columns(month=LINEAGE_FROM_PATH["source_month"])
        )
        self._arrivals = arrivals_df.union(heartbeat_df.selectExpr("int(NULL)"))

    def start(
        self, warehouse: Warehouse, target: TableSpec, sink: Sink, every: str | None
    ) -> StreamingQuery:
        """See :class:`tripmart.streaming.source.Feed`."""
        checkpoint_dir = warehouse.progress_folder(target)
        watcher = _LandingWatcher(
            warehouse, self._folder, checkpoint_dir, sink, logged=target == FACT_TRIPS
        )
        return start_batch_query(self._arrivals, checkpoint_dir, watcher.process, every)


class _LandingWatcher:
    """Batch handler for one run of a feed. Like Spark's file source, it tracks seen files in memory."""

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        checkpoint_dir: str,
        sink: Sink,
        logged: bool,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._folder = folder
        self._sink = sink
        self._logged = logged
        self._notes = Folder(self._spark, f"{checkpoint_dir}/verdicts")
        self._verdicts: dict[_FileMetadata, str] = {}
        for name in self._notes.names():
            if name.endswith(".json"):
                self._remember(self._read_note(name))

    def process(self, arrivals_df: DataFrame, batch_id: int) -> None:
        """Validate and load a batch, writing its manifest first so a replay loads the same files."""
        manifest_name = f"{batch_id:012d}.json"
        landing = None
        if self._notes.has(manifest_name):
            statuses = self._read_note(manifest_name)
        elif pending_files := self._due_files(
            set(monthly_counts(arrivals_df.dropna(), "month"))
        ):
            landing, reject_reasons = validate_files(
                self._spark, _group_paths_by_month(pending_files)
            )
            statuses = {
                file: reject_reasons.get(file.month, _ACCEPTED)
                for file in pending_files
            }
            log_outcomes(
                self._warehouse, "failed", reject_reasons if self._logged else {}
            )
            self._notes.write_text(manifest_name, json.dumps(list(statuses.items())))
            self._remember(statuses)
        else:
            return

        accepted_by_month = _group_paths_by_month(
            file for file in statuses if statuses[file] == _ACCEPTED
        )
        if landing is None or landing.months != accepted_by_month.keys():
            landing = open_files(self._spark, accepted_by_month)
        if missing_months := sorted(accepted_by_month.keys() - landing.months):
            raise InvalidInputError(
                f"the files of months {missing_months} changed while they were loading"
            )
        if accepted_by_month:
            with LoggedAttempt(
                self._warehouse, accepted_by_month if self._logged else ()
            ):
                self._sink(conform_all(landing.deliveries), batch_id)

    def _due_files(self, batch_months: set[int]) -> list[_FileMetadata]:
        """Return the files not yet accepted, for months where they differ from the rejected set."""
        accepted_paths = {
            file.path for file, status in self._verdicts.items() if status == _ACCEPTED
        }
        rejected_files = {
            file for file, status in self._verdicts.items() if status != _ACCEPTED
        }
        paths = list_landing_paths(self._spark, self._folder)
        if batch_months:
            months_to_scan = batch_months | {file.month for file in rejected_files}
            paths = {
                month: path for month, path in paths.items() if month in months_to_scan
            }
        if not paths:
            return []
        files_df = (
            self._spark.read.format("binaryFile")
            .load(list(paths.values()))
            .selectExpr(
                LINEAGE_FROM_PATH["source_month"],
                "path",
                "length",
                "unix_micros(modificationTime)",
            )
        )
        pending_files = {
            _FileMetadata(*row)
            for row in files_df.collect()
            if row.path not in accepted_paths
        }
        changed_months = {file.month for file in pending_files ^ rejected_files}
        return sorted(file for file in pending_files if file.month in changed_months)

    def _remember(self, statuses: dict[_FileMetadata, str]) -> None:
        """Cache new file statuses, discarding earlier rejections for the same months."""
        months = {file.month for file in statuses}
        retained_statuses = {
            file: status
            for file, status in self._verdicts.items()
            if status == _ACCEPTED or file.month not in months
        }
        self._verdicts = retained_statuses | statuses

    def _read_note(self, name: str) -> dict[_FileMetadata, str]:
        return {
            _FileMetadata(*file): status
            for file, status in json.loads(self._notes.read_text(name))
        }


def _group_paths_by_month(files: Iterable[_FileMetadata]) -> dict[int, list[str]]:
    paths = defaultdict(list)
    for file in files:
        paths[file.month].append(file.path)
    return dict(paths)
