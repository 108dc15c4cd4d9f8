"""Schema definitions for trip records and all warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from tripmart.functions.expressions import to_ddl

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"

# Record-level lineage. ``source_row`` is unique within its file.
LINEAGE_COLUMNS = {
    "source_row": "bigint",
    "source_file": "string",
    "source_month": "int",
}

# The 20 columns that describe a trip, with their types in the current file layout.
TRIP_COLUMNS = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "double",
    "payment_type": "double",
    "trip_type": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# Columns that preserve the original text of unparseable timestamps in raw records.
RAW_TIMESTAMP_COLUMNS = {PICKUP: "pickup_text", DROPOFF: "dropoff_text"}

# Defaults for missing values in the amount columns other than the fare.
CHARGE_DEFAULTS = {
    "extra": 0.0,
    "mta_tax": 0.0,
    "tip_amount": 0.0,
    "tolls_amount": 0.0,
    "ehail_fee": None,
    "improvement_surcharge": 0.0,
    "total_amount": 0.0,
    "congestion_surcharge": 0.0,
}


class Field(NamedTuple):
    """A column definition."""

    name: str
    type: str
    comment: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    The ``partition_column`` holds an integer month or day. The ``keys`` columns are required on
    write; any other missing column is filled with nulls.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    partition_column: str | None = None
    keys: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        """The column names, in schema order."""
        return [field.name for field in self.fields]

    @property
    def column_types(self) -> dict[str, str]:
        """A mapping of column name to data type, in schema order."""
        return {field.name: field.type for field in self.fields}

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return to_ddl(self.column_types)


_MONEY_TYPE = "decimal(10,2)"
_REVENUE = Field("revenue", "decimal(20,2)", "Sum of the metered fares")
_TRIPS = Field("trips", "bigint", "Number of trips")
_PICKUP_MONTH = Field("pickup_month", "int", "Month of the pickup, yyyyMM")
_PICKUP_ZONE = Field("pickup_location_key", "bigint", "Pickup zone; -1 if unknown")
_PICKUP_DAY = Field("pickup_date_key", "int", "Day of the pickup, yyyyMMdd")
_ZONE_NAME = Field(
    "zone_name", "string", "Name of the zone; several zones may share one"
)
_BOROUGH = Field("borough", "string", "Borough of the zone")
_IS_ACTIVE = Field("is_active", "boolean", "Whether the code is in use")
_SOURCE_ROW = Field("source_row", "bigint", "Number of the record in its delivery")
_SOURCE_FILE = Field("source_file", "string", "File that delivered the record")
_SOURCE_MONTH = Field(
    "source_month", "int", "Month that the file was delivered for, yyyyMM"
)
_LAST_BATCH = Field("last_batch", "bigint", "Latest micro-batch counted in this row")

_NARROW_FACT_FIELDS = (
    Field("trip_id", "string", "Identifies the trip; rows that share one are copies"),
    Field("vendor_key", "int", "Meter vendor; -1 if unknown"),
    _PICKUP_ZONE,
    Field("dropoff_location_key", "bigint", "Dropoff zone; -1 if unknown"),
    Field("payment_type_key", "int", "Way of paying; -1 if unknown"),
    Field("rate_code_key", "int", "Tariff; -1 if unknown"),
    _PICKUP_DAY,
    Field("pickup_time_key", "int", "Quarter hour of the pickup, HHMM"),
    Field("dropoff_time_key", "int", "Quarter hour of the dropoff, HHMM"),
    Field("passenger_count", "int", "Riders; 0 if unknown"),
    Field("trip_distance_miles", _MONEY_TYPE, "Metered distance"),
    Field("trip_duration_minutes", "int", "Wall-clock minutes, rounded half to even"),
    Field("fare_amount", _MONEY_TYPE, "Metered fare"),
)
NARROW_FACT_COLUMNS = [field.name for field in _NARROW_FACT_FIELDS]

FACT_TRIPS = TableSpec(
    "fact_trips",
    "One row per valid trip",
    (
        _SOURCE_ROW,
        *_NARROW_FACT_FIELDS,
        Field("pickup_datetime", "timestamp_ntz", "Meter on, wall-clock time"),
        Field("dropoff_datetime", "timestamp_ntz", "Meter off, wall-clock time"),
        Field("dropoff_date_key", "int", "Day of the dropoff, yyyyMMdd"),
        Field("trip_type_key", "int", "Way of hiring; -1 if unknown"),
        Field("store_and_fwd_flag", "string", "Y if the cab sent the record later"),
        Field("extra", _MONEY_TYPE, "Rush-hour and night extras"),
        Field("mta_tax", _MONEY_TYPE, "Transit tax"),
        Field("tip_amount", _MONEY_TYPE, "Tip, recorded for card payments only"),
        Field("tolls_amount", _MONEY_TYPE, "Tolls"),
        Field(
            "ehail_fee",
            _MONEY_TYPE,
            "Fee for hailing by app; null if none was reported",
        ),
        Field("improvement_surcharge", _MONEY_TYPE, "Flat surcharge per hire"),
        Field("total_amount", _MONEY_TYPE, "Total as reported, never recomputed"),
        Field("congestion_surcharge", _MONEY_TYPE, "Surcharge for the congested area"),
        _SOURCE_FILE,
        Field("loaded_at", "timestamp_ntz", "Time of the load, UTC"),
        _PICKUP_MONTH,
    ),
    partition_column="pickup_month",
    keys=("trip_id",),
)

DIM_VENDOR = TableSpec(
    "dim_vendor",
    "Makers of the taxi meters",
    (
        Field("vendor_key", "int", "Meter code; -1 if unknown"),
        Field("vendor_name", "string", "Company name"),
        _IS_ACTIVE,
    ),
    keys=("vendor_key",),
)

DIM_PAYMENT_TYPE = TableSpec(
    "dim_payment_type",
    "Ways to pay for a trip",
    (
        Field("payment_type_key", "int", "Meter code; -1 if unknown"),
        Field("payment_name", "string", "Name shown in reports"),
        Field("is_electronic", "boolean", "Whether the payment is cashless"),
        _IS_ACTIVE,
    ),
    keys=("payment_type_key",),
)

DIM_RATE_CODE = TableSpec(
    "dim_rate_code",
    "Tariffs",
    (
        Field("rate_code_key", "int", "Meter code; -1 if unknown"),
        Field("rate_code_desc", "string", "Name shown in reports"),
        _IS_ACTIVE,
    ),
    keys=("rate_code_key",),
)

DIM_TRIP_TYPE = TableSpec(
    "dim_trip_type",
    "Ways to hire a cab",
    (
        Field("trip_type_key", "int", "Meter code; -1 if unknown"),
        Field("trip_type_name", "string", "Name shown in reports"),
        _IS_ACTIVE,
    ),
    keys=("trip_type_key",),
)

DIM_LOCATION = TableSpec(
    "dim_location",
    "Taxi zones, with placeholders for unlisted zones that trips use",
    (
        Field("location_key", "bigint", "Zone id as the meter reports it"),
        _ZONE_NAME,
        _BOROUGH,
        Field("service_zone", "string", "Service area; null for placeholders"),
        Field("is_airport", "boolean", "Whether the zone is an airport"),
        Field("is_boro_zone", "boolean", "Whether it lies in the outer service area"),
        Field("is_yellow_zone", "boolean", "Whether it lies in the inner service area"),
        Field("is_downtown", "boolean", "False until maintained by hand"),
        Field("is_tourist_area", "boolean", "False until maintained by hand"),
        Field("latitude", "double", "Null until maintained by hand"),
        Field("longitude", "double", "Null until maintained by hand"),
    ),
    keys=("location_key",),
)

DIM_DATE = TableSpec(
    "dim_date",
    "The calendar, one row per day",
    (
        Field("date_key", "int", "The day as yyyyMMdd"),
        Field("full_date", "date", "The day"),
        Field("year", "int", "Calendar year"),
        Field("quarter", "int", "1 to 4"),
        Field("month", "int", "1 to 12"),
        Field("day", "int", "Day of the month"),
        Field("day_of_week", "int", "0 on the first day of the week"),
        Field("week_of_year", "int", "ISO week"),
        Field("day_name", "string", "English name of the weekday"),
        Field("month_name", "string", "English name of the month"),
        Field("season", "string", "Meteorological season in the north"),
        Field("is_weekend", "boolean", "Saturday or Sunday"),
        Field("is_holiday", "boolean", "False until maintained by hand"),
    ),
    keys=("date_key",),
)

DIM_TIME = TableSpec(
    "dim_time",
    "The clock, one row per quarter hour",
    (
        Field("time_key", "int", "Start of the quarter hour, HHMM"),
        Field("hour", "int", "0 to 23"),
        Field("minute", "int", "0, 15, 30 or 45"),
        Field("hour_12", "int", "1 to 12"),
        Field("am_pm", "string", "AM or PM"),
        Field("time_of_day", "string", "Morning, Afternoon, Evening or Night"),
        Field("is_business_hours", "boolean", "From 9:00 to before 17:00"),
        Field("is_rush_hour", "boolean", "Within the morning or evening peak"),
    ),
    keys=("time_key",),
)

DIMENSIONS = (
    DIM_VENDOR,
    DIM_PAYMENT_TYPE,
    DIM_RATE_CODE,
    DIM_TRIP_TYPE,
    DIM_LOCATION,
    DIM_DATE,
    DIM_TIME,
)

LOCATION_REGISTRY = TableSpec(
    "location_registry",
    "Surrogate keys handed out for zone ids",
    (
        Field("location_key", "bigint", "Surrogate key"),
        Field("location_id", "bigint", "Zone id as the meter reports it"),
        _ZONE_NAME,
        _BOROUGH,
        Field("created_at", "timestamp_ntz", "When the key was handed out, UTC"),
    ),
    keys=("location_key", "location_id"),
)

KEYED_TRIPS = TableSpec(
    "keyed_trips",
    "One row per trip, with a serial key and with foreign keys that all have a member",
    (
        Field("trip_key", "bigint", "Numbers the trips from 1"),
        *(
            (
                field._replace(comment="Surrogate key from the location registry")
                if field.name.endswith("_location_key")
                else field
            )
            for field in FACT_TRIPS.fields
        ),
    ),
    partition_column="pickup_month",
    keys=("trip_key", "trip_id"),
)

UNMIGRATED_TRIPS = TableSpec(
    "unmigrated_trips",
    "Trips that a broken foreign key keeps out of the keyed table",
    (
        *FACT_TRIPS.fields,
        Field("status", "string", "The first rule that the trip breaks"),
    ),
    keys=("trip_id",),
)

LOAD_RUNS = TableSpec(
    "load_runs",
    "The log of attempts at loading a month",
    (
        Field("run_id", "bigint", "Higher for later entries"),
        _SOURCE_MONTH,
        Field("attempt", "int", "Counts the month's attempts from 1"),
        Field("run_state", "string", "queued, running, failed or success"),
        Field("last_task", "string", "The step that was reached"),
        Field("started_at", "timestamp_ntz", "Start of the attempt, UTC"),
        Field("ended_at", "timestamp_ntz", "Its end; null while it is running"),
    ),
    keys=("run_id", "source_month"),
)

# Template for the staging tables. Each layout has its own table, which extends these columns.
STAGING = TableSpec(
    "staging",
    "Raw records of one layout, awaiting their load",
    (_SOURCE_ROW, _SOURCE_FILE, _SOURCE_MONTH),
    partition_column="source_month",
)

QUARANTINE = TableSpec(
    "quarantine",
    "Records that cleaning dropped",
    (
        _SOURCE_ROW,
        _SOURCE_FILE,
        *(Field(name, dtype, "As delivered") for name, dtype in TRIP_COLUMNS.items()),
        *(
            Field(name, "string", "The time, if unreadable")
            for name in RAW_TIMESTAMP_COLUMNS.values()
        ),
        Field("reason", "string", "The first rule that the record breaks"),
        _SOURCE_MONTH,
    ),
    partition_column="source_month",
)

DAILY_SUMMARY = TableSpec(
    "daily_summary",
    "Trips and revenue per day and pickup zone",
    (
        _PICKUP_DAY,
        _PICKUP_ZONE,
        _TRIPS,
        _REVENUE,
        Field(
            "merge_action",
            "string",
            "kept since the first build, else updated or inserted",
        ),
        _PICKUP_MONTH,
    ),
    partition_column="pickup_month",
)

ZONE_DEMAND = TableSpec(
    "zone_demand",
    "Running pickups and revenue per quarter hour and zone",
    (
        Field("window_start", "timestamp_ntz", "Start of the quarter hour"),
        _PICKUP_ZONE,
        _TRIPS,
        _REVENUE,
        _LAST_BATCH,
        _PICKUP_DAY,
    ),
    partition_column="pickup_date_key",
)

BOROUGH_REVENUE = TableSpec(
    "borough_revenue",
    "Running trips and revenue per day and pickup borough",
    (
        Field("full_date", "date", "Day of the pickup"),
        _BOROUGH,
        _TRIPS,
        _REVENUE,
        _LAST_BATCH,
        _PICKUP_DAY,
    ),
    partition_column="pickup_date_key",
)

FILE_QUALITY = TableSpec(
    "file_quality",
    "Running counts of valid and rejected records per file",
    (
        _SOURCE_FILE,
        Field("records", "bigint", "All records of the file"),
        Field("no_pickup", "bigint", "Rejected for lack of a pickup time"),
        Field(
            "wrong_month", "bigint", "Rejected for a pickup outside the file's month"
        ),
        Field("bad_distance", "bigint", "Rejected for the distance"),
        Field("bad_fare", "bigint", "Rejected for the fare"),
        Field("too_short", "bigint", "Rejected for lasting under a minute"),
        Field("too_long", "bigint", "Rejected for lasting a day or more"),
        Field("valid_rows", "bigint", "Records that break no rule"),
        _LAST_BATCH,
    ),
)

MONTHLY_SKETCHES = TableSpec(
    "monthly_sketches",
    "Mergeable summaries from which distinct counts of any period are estimated",
    (
        _PICKUP_MONTH,
        Field("fact_rows", "bigint", "Exact number of fact rows"),
        Field("trip_sketch", "binary", "HyperLogLog sketch of the trip ids"),
        Field("route_sketch", "binary", "HyperLogLog sketch of the pairs of zones"),
    ),
)

TABLES = (
    FACT_TRIPS,
    *DIMENSIONS,
    LOCATION_REGISTRY,
    LOAD_RUNS,
    KEYED_TRIPS,
    UNMIGRATED_TRIPS,
    QUARANTINE,
    DAILY_SUMMARY,
    ZONE_DEMAND,
    BOROUGH_REVENUE,
    FILE_QUALITY,
    MONTHLY_SKETCHES,
)
