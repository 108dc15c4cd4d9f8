"""Access to a dataset folder, which stores each input table as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.star import Star
from tripmart.schemas import FACT_TRIPS
from tripmart.sources.records import conform

ZONE_SCHEMA = (
    "location_id bigint, borough string, zone_name string, service_zone string"
)


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in ``folder``; the README lists them."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table, which may be a single file or a folder of files."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, inferring the schema from its files."""
        return self.spark.read.parquet(self.path(name))

    def deliveries(self) -> list[DataFrame]:
        """Read the raw landed records as one DataFrame per file layout."""
        return [self.table("trip_records"), self.table("legacy_trip_records")]

    def records(self) -> DataFrame:
        """Read and conform the landed records that use the current layout."""
        return conform(self.table("trip_records"))

    def zones(self) -> DataFrame:
        """Read the zone lookup table."""
        return self.spark.read.schema(ZONE_SCHEMA).parquet(self.path("zone_lookup"))

    def fact(self) -> DataFrame:
        """Read the fact rows written by previous loads."""
        fact_df = self.spark.read.schema(FACT_TRIPS.schema).parquet(
            self.path("warehouse_trips")
        )
        return fact_df.drop("source_row", "pickup_month")

    def star(self) -> Star:
        """Build a star schema from the fact rows, standard dimensions and zone lookup."""
        return Star.of(self.fact(), self.zones())
