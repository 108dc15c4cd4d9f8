"""External catalog tables updated with the write-audit-publish pattern.

Plain Parquet has no transactions, and overwriting in place loses data if a job fails midway.
New data is therefore written to a new *load* folder, and ``ALTER TABLE`` points the table or
partition at it. Partition swaps are atomic, even on object stores; a table can be overwritten from
its own data; and running queries keep their files. Superseded folders are listed for manual
cleanup, never deleted automatically.

Each change is first written to a commit log next to the data. A catalog that lacks the table or
missed a change syncs from that log, much as ``RECOVER PARTITIONS`` does for the default layout.
"""

from __future__ import annotations

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.errors import VerificationError
from tripmart.folders import Folder, RunOwnedFolder
from tripmart.functions.expressions import (
    to_ddl,
    quote_identifier,
    literal,
    aliased_columns,
)
from tripmart.operators.months import filter_months, monthly_counts
from tripmart.schemas import TableSpec
from tripmart.session import unsorted_writes

# Maps each partition (a month, or the whole table) to its load folder; None drops the partition.
PartitionLocations = dict[str, str | None]

_UNPARTITIONED_KEY = "all"
# Table property holding the version of the last commit applied to the catalog.
_APPLIED_COMMIT_PROPERTY = "tripmart.note"
# Keep row groups small: each open file buffers one, and a read split cannot be smaller than one.
_PARQUET_OPTIONS = {"parquet.block.size": str(16 << 20)}


class _CommitLog:
    """A versioned log of a table's catalog metadata: partition locations and added columns."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def last_number(self, known_version: int) -> int:
        """Return the latest commit version, listing the folder only if ``known_version`` is stale."""
        if not self._folder.has(self._name(known_version + 1)):
            return known_version
        commit_files = [name for name in self._folder.names() if name.endswith(".json")]
        return int(commit_files[-1].removesuffix(".json"))

    def read(self, version: int) -> tuple[PartitionLocations, dict[str, str]]:
        commit = (
            json.loads(self._folder.read_text(self._name(version))) if version else {}
        )
        return commit.get("pointers", {}), commit.get("columns", {})

    def note(
        self, base_version: int, locations: PartitionLocations, columns: dict[str, str]
    ) -> None:
        base_locations, base_columns = self.read(base_version)
        commit = {
            "pointers": base_locations | locations,
            "columns": base_columns | columns,
        }
        self._folder.write_text(self._name(base_version + 1), json.dumps(commit))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"


class _CatalogTable(ABC):
    """Base class for unpartitioned and month-partitioned tables."""

    def __init__(
        self, spark: SparkSession, database: str, folder: Folder, spec: TableSpec
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"{quote_identifier(database)}.{quote_identifier(spec.name)}"
        self._folder = folder
        self._loads = folder / "loads"
        self._history = _CommitLog(folder / "history")
        self._publishing = threading.RLock()
        self._applied = 0

    def create(self) -> None:
        """Register the table in the catalog if it is missing, then apply any pending commits."""
        if self.spark.catalog.tableExists(self.name):
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            self._applied = int(properties.get(_APPLIED_COMMIT_PROPERTY, 0))
        else:
            columns = (
                f"{f.name} {f.type} COMMENT {literal(f.comment)}"
                for f in self.spec.fields
            )
            partition_column = self.spec.partition_column
            partition_clause = (
                f"PARTITIONED BY ({partition_column})" if partition_column else ""
            )
            location = self._folder / "initial"
            location.create()
            self.spark.sql(
                f"CREATE TABLE {self.name} ({', '.join(columns)}) USING parquet {partition_clause} "
                f"LOCATION {literal(location)} COMMENT {literal(self.spec.comment)}"
            )
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        self._catch_up()
        return self.spark.table(self.name)

    def add_columns(self, columns: Mapping[str, str]) -> dict[str, str]:
        """Add any missing ``columns`` (name to type) and return the resulting schema."""
        existing_columns = dict(self.read().dtypes)
        new_columns = {
            name: dtype
            for name, dtype in columns.items()
            if name not in existing_columns
        }
        self._publish({}, new_columns)
        return dict(self.read().dtypes) if new_columns else existing_columns

    def new_load(self) -> RunOwnedFolder:
        """Return a new, empty folder for staging unpublished data."""
        return self._loads.new_subfolder()

    @abstractmethod
    def retired_folders(self) -> list[str]:
        """List folders the table does not reference. Safe to delete while no job is running."""

    @abstractmethod
    def _point(self, locations: PartitionLocations) -> None:
        """Set the catalog location of the table or each given partition to its load folder."""

    def _publish(
        self, locations: PartitionLocations, columns: dict[str, str] | None = None
    ) -> None:
        if locations or columns:
            with self._publishing:
                self._catch_up()
                self._history.note(self._applied, locations, columns or {})
                self._catch_up()

    def _catch_up(self) -> None:
        """Apply pending commits to the catalog. Safe to retry after a failure at any point."""
        with self._publishing:
            latest_version = self._history.last_number(self._applied)
            if latest_version == self._applied:
                return
            old_locations, old_columns = self._history.read(self._applied)
            locations, columns = self._history.read(latest_version)
            existing_columns = (
                self.spark.table(self.name).columns
                if columns != old_columns
                else columns
            )
            if new_columns := {
                name: dtype
                for name, dtype in columns.items()
                if name not in existing_columns
            }:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(new_columns)})"
                )
            if changed_locations := dict(locations.items() - old_locations.items()):
                self._point(changed_locations)
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_APPLIED_COMMIT_PROPERTY}' = {latest_version})"
            )
            self._applied = latest_version

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table's schema, first adding any new columns to the table."""
        if missing_keys := [name for name in self.spec.keys if name not in df.columns]:
            raise ValueError(
                f"rows for {self.spec.name} lack the key columns {missing_keys}"
            )
        schema = self.add_columns(dict(df.dtypes))
        source_columns = {name: quote_identifier(name) for name in df.columns}
        cast_exprs = {
            name: f"CAST({source_columns.get(name, 'NULL')} AS {schema[name]})"
            for name in schema
        }
        return df.select(*aliased_columns(**cast_exprs))

    def _location(self, partition_spec: str = "") -> str:
        self._catch_up()
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} {partition_spec}"
        ).collect()
        return next(
            row.data_type for row in metadata_rows if row.col_name == "Location"
        )


class Table(_CatalogTable):
    """An unpartitioned table, such as a dimension."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        load_folder = self.new_load()
        self._aligned(df).write.parquet(str(load_folder), mode="append")
        self._publish({_UNPARTITIONED_KEY: load_folder.name})

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without rewriting existing rows."""
        self._aligned(df).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def retired_folders(self) -> list[str]:
        active_path = self._location()
        return [
            path
            for name in self._loads.names()
            if (path := f"{self._loads}/{name}") != active_path
        ]

    def _point(self, locations: PartitionLocations) -> None:
        location = literal(f"{self._loads}/{locations[_UNPARTITIONED_KEY]}")
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")


class MonthlyTable(_CatalogTable):
    """A table partitioned by month, with each partition published independently.

    Frequently updated tables can be partitioned by day instead, in which case "month" means "day".
    """

    @property
    def column(self) -> str:
        """The partition column."""
        return self.spec.partition_column

    def months(self) -> set[int]:
        """Return the months that contain data, using catalog metadata instead of a table scan."""
        self._catch_up()
        return self._catalog_months()

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read the given months, or the whole table if ``months`` is ``None``."""
        return filter_months(super().read(), self.column, months)

    def folder_of(self, month: int) -> str:
        """Return the storage location of an existing month's partition."""
        return self._location(self._partition(month))

    def replace_months(
        self,
        df: DataFrame,
        months: Iterable[int] = (),
        expected: Mapping[int, int] | None = None,
    ) -> None:
        """Overwrite every partition present in ``df``; see :meth:`publish` for the options."""
        self.publish(self.write(df), months, expected)

    def write(self, df: DataFrame) -> RunOwnedFolder:
        """Write ``df`` to a new load folder, which is invisible to readers until :meth:`publish`."""
        load_folder = self.new_load()
        writer = self._aligned(df).write.options(**_PARQUET_OPTIONS)
        with unsorted_writes(df.sparkSession):
            writer.parquet(str(load_folder), mode="append", partitionBy=self.column)
        return load_folder

    def publish(
        self,
        load_folder: RunOwnedFolder,
        months: Iterable[int] = (),
        expected: Mapping[int, int] | None = None,
    ) -> None:
        """Publish the partitions in ``load_folder`` and drop any of ``months`` missing from it.

        If ``expected`` is given, the row count per month is verified first, and nothing is
        published unless the counts match exactly.
        """
        written_months = load_folder.partition_values(self.column)
        if expected is not None:
            staged_df = self.spark.read.schema(f"{self.column} int").parquet(
                str(load_folder)
            )
            actual = monthly_counts(staged_df, self.column) if written_months else {}
            if actual != {month: count for month, count in expected.items() if count}:
                raise VerificationError(
                    f"{load_folder} holds {actual} rows instead of {dict(expected)}"
                )
        tombstones = {str(month): None for month in months}
        self._publish(
            tombstones
            | {str(month): load_folder.name for month in sorted(written_months)}
        )

    def append(self, df: DataFrame, months: Collection[int]) -> None:
        """Append ``df``, whose rows must fall within ``months``.

        Each new partition is published atomically; existing partitions are appended to in place.
        """
        existing_months = self.months().intersection(months)
        if new_months := set(months) - existing_months:
            self.replace_months(filter_months(df, self.column, new_months))
        if existing_months:
            self._aligned(
                filter_months(df, self.column, existing_months)
            ).write.insertInto(self.name)
            self.spark.catalog.refreshTable(self.name)

    def drop_months(self, months: Iterable[int]) -> None:
        """Drop the partitions for ``months``, ignoring any that do not exist."""
        self._publish(
            {str(month): None for month in sorted(self.months().intersection(months))}
        )

    def retired_folders(self) -> list[str]:
        active_paths = {self.folder_of(month) for month in self.months()}
        written_paths = (
            f"{self._loads}/{name}/{self.column}={month}"
            for name in self._loads.names()
            for month in sorted((self._loads / name).partition_values(self.column))
        )
        return [path for path in written_paths if path not in active_paths]

    def _point(self, locations: PartitionLocations) -> None:
        existing_months = set(map(str, self._catalog_months()))
        add_clauses, drop_clauses = [], []
        for month, load_name in locations.items():
            partition_spec = self._partition(month)
            location = literal(f"{self._loads}/{load_name}/{self.column}={month}")
            if load_name is None:
                drop_clauses.append(partition_spec)
            elif month in existing_months:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {partition_spec} SET LOCATION {location}"
                )
            else:
                add_clauses.append(f"{partition_spec} LOCATION {location}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")
        if drop_clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(drop_clauses)}"
            )

    def _catalog_months(self) -> set[int]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {int(row.partition.split("=")[1]) for row in partitions}

    def _partition(self, month: int | str) -> str:
        return f"PARTITION ({self.column} = {literal(str(month))})"
