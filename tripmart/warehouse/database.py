"""Entry point for accessing a warehouse's tables."""

from __future__ import annotations

import atexit
import hashlib
import threading
from dataclasses import replace
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tripmart.folders import Folder
from tripmart.functions.expressions import quote_identifier, literal
from tripmart.operators.cleaning import with_pickup_month
from tripmart.operators.star import Star
from tripmart.schemas import DIM_LOCATION, FACT_TRIPS, STAGING, TABLES, TableSpec
from tripmart.session import new_scratch_path
from tripmart.warehouse.tables import MonthlyTable, Table

_scratch_warehouses: list[Warehouse] = []


class Warehouse:
    """The tables under ``location``, registered in the catalog as ``database``.

    Tables are created on first use. Only one job may write to a table at a time.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        digest = hashlib.sha256(str(self.folder).encode()).hexdigest()
        self.database = database or f"tripmart_{digest[:12]}"
        self._tables: dict[str, Table | MonthlyTable] = {}
        self._creating = threading.Lock()

        quoted_name = quote_identifier(self.database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted_name} LOCATION {literal(self.folder)}"
        )
        catalog_location = unquote(spark.catalog.getDatabase(quoted_name).locationUri)
        if str(Folder(spark, catalog_location)) != str(self.folder):
            raise ValueError(
                f"database {self.database} already lies at {catalog_location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space; see :func:`drop_scratch`."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        _scratch_warehouses.append(warehouse)
        return warehouse

    def table(self, spec: TableSpec) -> Table | MonthlyTable:
        """Return the table declared by ``spec``, creating it empty if it does not exist."""
        with self._creating:
            if spec.name not in self._tables:
                table_cls = MonthlyTable if spec.partition_column else Table
                table = table_cls(
                    self.spark, self.database, self.folder / spec.name, spec
                )
                table.create()
                self._tables[spec.name] = table
            return self._tables[spec.name]

    @property
    def fact(self) -> MonthlyTable:
        """The fact table."""
        return self.table(FACT_TRIPS)

    @property
    def locations(self) -> Table:
        """The location dimension."""
        return self.table(DIM_LOCATION)

    @property
    def archive_folder(self) -> str:
        """The folder where monthly loads archive the raw records."""
        return f"{self.folder}/archive"

    def progress_folder(self, spec: TableSpec) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return f"{self.folder}/{spec.name}/{self._progress_names(spec)[-1]}"

    def forget_progress(self, spec: TableSpec) -> None:
        """Create a new checkpoint location so the table's stream rereads all files on next start."""
        (
            self.folder / spec.name / f"progress-{len(self._progress_names(spec)):06d}"
        ).create()

    def staging_table(self, layout: str) -> MonthlyTable:
        """Return the ``staging_<layout>`` table."""
        return self.table(replace(STAGING, name=f"{STAGING.name}_{layout}"))

    def staging_tables(self) -> list[MonthlyTable]:
        """Return the staging tables for all layouts staged so far."""
        prefix = f"{STAGING.name}_"
        names = (name for name in self.folder.names() if name.startswith(prefix))
        return [self.staging_table(name.removeprefix(prefix)) for name in names]

    def star(self, unique_ids: bool = False) -> Star:
        """Return the fact and dimension tables as a star schema for reporting."""
        return Star(self.fact.read(), lambda spec: self.table(spec).read(), unique_ids)

    def import_fact(self, fact: DataFrame) -> None:
        """Import external fact rows as is, overwriting their months. Missing columns become null."""
        self.fact.replace_months(with_pickup_month(fact))

    def retired_folders(self) -> list[str]:
        """List folders no longer referenced by any table. Safe to delete while no job is running."""
        folder_names = self.folder.names()
        tables = [
            self.table(spec) for spec in TABLES if spec.name in folder_names
        ] + self.staging_tables()
        return [folder for table in tables for folder in table.retired_folders()]

    def _progress_names(self, spec: TableSpec) -> list[str]:
        names = (self.folder / spec.name).names()
        return ["progress", *(name for name in names if name.startswith("progress-"))]


@atexit.register
def drop_scratch() -> None:
    """Drop this process's scratch warehouses so they do not accumulate in the metastore.

    Runs at exit. Call it explicitly before stopping a session, once all results have been read.
    """
    while _scratch_warehouses:
        warehouse = _scratch_warehouses.pop()
        if warehouse.spark.sparkContext is SparkContext._active_spark_context:
            warehouse.spark.sql(
                f"DROP DATABASE IF EXISTS {quote_identifier(warehouse.database)} CASCADE"
            )
