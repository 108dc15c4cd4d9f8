"""Validation rules and key derivation that transform trip records into fact rows.

Every step is a filter or a projection, so the pipeline runs in the scan stage without a shuffle.
The input is conformed records, as returned by :func:`tripmart.sources.records.conform`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from tripmart.folders import utc_now
from tripmart.functions.expressions import derive_columns, literal, is_in
from tripmart.functions.numbers import round_to_decimal
from tripmart.functions.times import (
    date_key,
    minutes_between,
    month_key,
    month_from_date_key,
    time_key,
)
from tripmart.operators import codes
from tripmart.operators.codes import UNKNOWN_KEY
from tripmart.schemas import (
    CHARGE_DEFAULTS,
    DROPOFF,
    FACT_TRIPS,
    NARROW_FACT_COLUMNS,
    PICKUP,
)

Transform = Callable[[DataFrame], DataFrame]

# Exclusive upper bound that keeps amounts within decimal(10,2).
AMOUNT_LIMIT = 99_999_999

# Validation predicates keyed by reject reason, in order of precedence.
# Null fails every rule. So does NaN, which Spark sorts above the limit. The duration bounds
# correspond to a rounded duration of 1 to 1439 minutes.
RULES = {
    "no_pickup": f"{PICKUP} IS NOT NULL",
    "wrong_month": f"{month_key(PICKUP)} = source_month",
    "bad_distance": f"trip_distance > 0 AND trip_distance < {AMOUNT_LIMIT}",
    "bad_fare": f"fare_amount > 0 AND fare_amount < {AMOUNT_LIMIT}",
    "too_short": f"{DROPOFF} - {PICKUP} > INTERVAL '00:00:30' HOUR TO SECOND",
    "too_long": f"{DROPOFF} - {PICKUP} < INTERVAL '23:59:30' HOUR TO SECOND",
}
IS_VALID = " AND ".join(RULES.values())


def filter_valid_trips(records: DataFrame) -> DataFrame:
    """Keep records picked up in their source month with a valid distance, fare and duration."""
    return records.filter(IS_VALID)


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule that a record fails, or null if it is valid."""
    cases = (
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'" for reason, rule in RULES.items()
    )
    return derive_columns(records, reason=f"CASE {' '.join(cases)} END")


def filter_rejected_trips(records: DataFrame) -> DataFrame:
    """Return the records that :func:`filter_valid_trips` drops, each with its ``reason``."""
    return with_reject_reason(records).filter("reason IS NOT NULL")


def assign_trip_id(records: DataFrame) -> DataFrame:
    """Derive ``trip_id`` from each record's layout, source file and row number.

    The id is unique without coordination and deterministic across task retries and file replays.
    Records with identical trip columns still get distinct ids.
    """
    return derive_columns(
        records, trip_id="concat(layout, ':', source_file, ':', string(source_row))"
    )


def map_code_keys(records: DataFrame) -> DataFrame:
    """Map meter codes to dimension keys; null or unrecognized codes get the unknown key."""

    def build_key_expr(column: str, members: Iterable[tuple]) -> str:
        return f"if({is_in(column, (row[0] for row in members))}, int({column}), {UNKNOWN_KEY})"

    return derive_columns(
        records,
        vendor_key=build_key_expr("vendorid", codes.VENDORS),
        payment_type_key=build_key_expr("payment_type", codes.PAYMENT_TYPES),
        rate_code_key=build_key_expr("ratecodeid", codes.RATE_CODES),
        trip_type_key=build_key_expr("trip_type", codes.TRIP_TYPES),
    )


def map_location_keys(records: DataFrame) -> DataFrame:
    """Use positive zone ids as keys, even if not in the zone lookup; others get the unknown key."""
    return derive_columns(
        records,
        pickup_location_key=f"if(pulocationid > 0, pulocationid, {UNKNOWN_KEY})",
        dropoff_location_key=f"if(dolocationid > 0, dolocationid, {UNKNOWN_KEY})",
    )


def derive_time_keys(records: DataFrame) -> DataFrame:
    """Add a valid trip's pickup and dropoff date and time keys, and duration in whole minutes."""
    return derive_columns(
        records,
        pickup_datetime=PICKUP,
        dropoff_datetime=DROPOFF,
        pickup_month="source_month",
        pickup_date_key=date_key(PICKUP),
        dropoff_date_key=date_key(DROPOFF),
        pickup_time_key=time_key(PICKUP),
        dropoff_time_key=time_key(DROPOFF),
        trip_duration_minutes=minutes_between(PICKUP, DROPOFF),
    )


def settle_measures(records: DataFrame) -> DataFrame:
    """Round a valid trip's distance and amounts to two decimals; null passenger counts become 0."""
    charges = {
        name: round_to_decimal(
            f"if(abs({name}) < {AMOUNT_LIMIT}, {name}, {literal(default)})"
        )
        for name, default in CHARGE_DEFAULTS.items()
    }
    return derive_columns(
        records,
        passenger_count="coalesce(passenger_count, 0)",
        trip_distance_miles=round_to_decimal("trip_distance"),
        fare_amount=round_to_decimal("fare_amount"),
        **charges,
    )


_STEPS = (
    filter_valid_trips,
    settle_measures,
    derive_time_keys,
    map_code_keys,
    map_location_keys,
    assign_trip_id,
)


def build_fact(records: DataFrame) -> DataFrame:
    """Return ``source_row`` followed by the 13 core fact columns for each valid record."""
    return _apply_transforms(_STEPS, records).select("source_row", *NARROW_FACT_COLUMNS)


def build_fact_wide(
    records: DataFrame,
    loaded_at: datetime | None = None,
    transforms: Iterable[Transform] = (),
) -> DataFrame:
    """Build the full fact row for each valid record: core columns, times, charges and lineage.

    ``transforms`` are applied last and may add custom columns.
    """
    trips = _apply_transforms(_STEPS, records)
    fact = derive_columns(trips, loaded_at=literal(loaded_at or utc_now())).select(
        FACT_TRIPS.column_names
    )
    return _apply_transforms(transforms, fact)


def valid_routes(records: DataFrame) -> DataFrame:
    """Return valid records with both location keys, which is enough to backfill missing zones."""
    return map_location_keys(filter_valid_trips(records))


def with_pickup_month(fact: DataFrame) -> DataFrame:
    """Add the ``pickup_month`` partition column if it is missing."""
    if "pickup_month" in fact.columns:
        return fact
    return derive_columns(fact, pickup_month=month_from_date_key("pickup_date_key"))


def _apply_transforms(transforms: Iterable[Transform], df: DataFrame) -> DataFrame:
    for transform in transforms:
        df = df.transform(transform)
    return df
