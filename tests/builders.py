"""Builders for small test inputs. All trips and zones are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.star import Star
from tripmart.schemas import DROPOFF, FACT_TRIPS, LINEAGE_COLUMNS, PICKUP, TRIP_COLUMNS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "void": pa.null(),
}

_ZONE_COLUMNS = {
    "location_id": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}
ZONES = (
    (1, "North", "Mill Lane", "Boro Zone"),
    (2, "South", "Harbour", "Yellow Zone"),
    (3, "South", "Airfield", "Airports"),
    (4, "West", "Far Airfield", "EWR"),
)


def make_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from dicts, filling missing values with null."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(_to_arrow_table(columns, rows), schema)


def trip(
    month: int = 202401, seconds: float = 600, pickup: datetime | None = None, **changes
):
    """Build a valid trip record. Pickup defaults to the 15th of the source month."""
    pickup = pickup or datetime(month // 100, month % 100, 15, 8, 44, 59)
    code_columns = (
        "vendorid",
        "ratecodeid",
        "payment_type",
        "trip_type",
        "passenger_count",
    )
    return {
        "source_file": file_name(month),
        "source_month": month,
        PICKUP: pickup,
        DROPOFF: pickup + timedelta(seconds=seconds),
        **dict.fromkeys(code_columns, 1),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_distance": 2.5,
        "fare_amount": 12.5,
        **changes,
    }


def make_raw_trips_df(
    spark: SparkSession, *trips: dict, **column_types: str
) -> DataFrame:
    """Build raw trips numbered from 0, using the current schema with ``column_types`` overrides."""
    rows = [{"source_row": index, **record} for index, record in enumerate(trips)]
    return make_df(spark, LINEAGE_COLUMNS | TRIP_COLUMNS | column_types, rows)


def make_zones_df(spark: SparkSession, zones: Iterable[tuple] = ZONES) -> DataFrame:
    """Build a zone lookup DataFrame."""
    return make_df(
        spark, _ZONE_COLUMNS, [dict(zip(_ZONE_COLUMNS, zone)) for zone in zones]
    )


def make_fact_row(
    origin: int = 1, destination: int = 2, fare: float = 10, miles: float = 2, **changes
):
    """Build a fact row. :func:`make_fact_df` assigns a unique ``trip_id`` unless one is given."""
    return {
        **dict.fromkeys(
            ("vendor_key", "payment_type_key", "rate_code_key", "passenger_count"), 1
        ),
        "pickup_location_key": origin,
        "dropoff_location_key": destination,
        "pickup_date_key": 20240115,
        "pickup_time_key": 830,
        "dropoff_time_key": 845,
        "trip_duration_minutes": 10,
        "trip_distance_miles": Decimal(f"{miles:.2f}"),
        "fare_amount": Decimal(f"{fare:.2f}"),
        **changes,
    }


def make_fact_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a fact DataFrame without the partition column."""
    rows_with_ids = [
        {"trip_id": f"trip-{index}", **row} for index, row in enumerate(rows)
    ]
    return make_df(spark, FACT_TRIPS.column_types, rows_with_ids).drop("pickup_month")


def make_star_schema(
    spark: SparkSession, *rows: dict, zones: Iterable[tuple] = ZONES
) -> Star:
    """Build a star schema from the given fact rows."""
    return Star.of(make_fact_df(spark, *rows), make_zones_df(spark, zones))


def file_name(month: int) -> str:
    """Return the landing file name for a month."""
    return f"green_tripdata_{month // 100}-{month % 100:02d}.parquet"


def write_landing_file(
    folder: Path,
    *trips: dict,
    part: str = "",
    columns: Mapping[str, str] = TRIP_COLUMNS,
):
    """Write one month's records as its landing file, or as a ``part`` file in its directory."""
    path = folder / file_name(trips[0]["source_month"]) / part
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [{name: record.get(name.lower()) for name in columns} for record in trips]
    # Spark ignores hidden files, so a running stream never sees a partially written file.
    hidden_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(columns, rows), hidden_path)
    hidden_path.rename(path)


def corrupt_column(path: Path, name: str) -> None:
    """Overwrite one column's Parquet pages with invalid bytes, leaving the footer intact."""
    footer = pq.read_metadata(path)
    chunk = footer.row_group(0).column(footer.schema.names.index(name))
    with path.open("r+b") as file:
        file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)


def _to_arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(rows), schema)
