"""Boundary tests for trip validation rules and derived keys."""

from datetime import datetime
from decimal import Decimal
from math import inf, nan

import pytest

from tests.builders import make_raw_trips_df, trip
from tripmart.functions.expressions import derive_columns
from tripmart.operators import cleaning
from tripmart.schemas import DROPOFF, PICKUP
from tripmart.sources.records import conform

VALID_CASES = [
    (
        trip(),
        {"pickup_date_key": 20240115, "pickup_time_key": 830, "dropoff_time_key": 845},
    ),
    (trip(seconds=30.000001), {"trip_duration_minutes": 1}),
    (trip(seconds=90), {"trip_duration_minutes": 2}),
    (trip(seconds=150), {"trip_duration_minutes": 2}),
    (trip(seconds=86369.999999), {"trip_duration_minutes": 1439}),
    (
        trip(pickup=datetime(2024, 1, 31, 23, 55)),
        {"pickup_month": 202401, "dropoff_date_key": 20240201, "dropoff_time_key": 0},
    ),
    (
        trip(202403, 80 * 60, datetime(2024, 3, 10, 1, 10)),
        {"trip_duration_minutes": 80, "dropoff_time_key": 230},
    ),
    (
        trip(fare_amount=0.004, trip_distance=0.004),
        {"fare_amount": 0, "trip_distance_miles": 0},
    ),
    (trip(fare_amount=0.125), {"fare_amount": Decimal("0.12")}),
    (trip(fare_amount=99999998.999), {"fare_amount": 99999999}),
    (
        trip(vendorid=6, ratecodeid=99, payment_type=0, trip_type=3),
        {
            "vendor_key": -1,
            "rate_code_key": -1,
            "payment_type_key": -1,
            "trip_type_key": -1,
        },
    ),
    (trip(vendorid=None, ratecodeid=nan), {"vendor_key": -1, "rate_code_key": -1}),
    (
        trip(ratecodeid=6.9, passenger_count=2.9),
        {"rate_code_key": 6, "passenger_count": 2},
    ),
    (trip(passenger_count=1e10), {"passenger_count": 0}),
    (trip(pulocationid=0), {"pickup_location_key": -1}),
    (trip(dolocationid=2**40), {"dropoff_location_key": 2**40}),
    (
        trip(extra=-1.5, tip_amount=inf),
        {"extra": Decimal("-1.5"), "tip_amount": 0, "mta_tax": 0},
    ),
    (trip(ehail_fee=nan), {"ehail_fee": None}),
]

REJECTED_CASES = [
    (trip(**{PICKUP: None}, fare_amount=0), "no_pickup"),
    (trip(pickup=datetime(2023, 12, 31, 23, 59, 59)), "wrong_month"),
    (trip(pickup=datetime(2023, 1, 15)), "wrong_month"),
    *(
        (trip(trip_distance=distance, fare_amount=0), "bad_distance")
        for distance in (0, -1, None, nan, inf)
    ),
    *(
        (trip(fare_amount=fare, seconds=0), "bad_fare")
        for fare in (0, -1, None, nan, 99999999)
    ),
    *((trip(seconds=seconds), "too_short") for seconds in (-600, 0, 30)),
    (trip(**{DROPOFF: None}), "too_short"),
    (trip(seconds=86370), "too_long"),
    (trip(**{DROPOFF: datetime(9999, 12, 31)}), "too_long"),
]


@pytest.fixture(scope="module")
def records(spark):
    return conform(
        make_raw_trips_df(
            spark, *(record for record, _ in VALID_CASES + REJECTED_CASES)
        )
    )


@pytest.fixture(scope="module")
def fact_rows(records):
    return {row.source_row: row for row in cleaning.build_fact_wide(records).collect()}


@pytest.mark.parametrize("number", range(len(VALID_CASES)))
def test_valid_record_has_expected_keys_and_amounts(fact_rows, number):
    expected = VALID_CASES[number][1]
    assert {name: fact_rows[number][name] for name in expected} == expected


def test_invalid_records_are_rejected_with_first_failed_rule(records, fact_rows):
    rejected_rows = (
        cleaning.filter_rejected_trips(records).orderBy("source_row").collect()
    )
    assert [row.reason for row in rejected_rows] == [
        reason for _, reason in REJECTED_CASES
    ]
    assert sorted(fact_rows) == list(range(len(VALID_CASES)))


def test_duplicate_records_get_unique_ids_stable_across_repartitioning(spark):
    duplicates_df = conform(make_raw_trips_df(spark, trip(), trip()))
    trip_ids = [
        {row.source_row: row.trip_id for row in cleaning.build_fact(df).collect()}
        for df in (duplicates_df, duplicates_df.repartition(5))
    ]
    assert trip_ids[0] == trip_ids[1]
    assert len(set(trip_ids[0].values())) == 2


def test_transforms_add_columns(spark):
    def add_fare_per_mile(df):
        return derive_columns(df, fare_per_mile="fare_amount / trip_distance_miles")

    loaded_at = datetime(2024, 2, 1)
    fact_df = cleaning.build_fact_wide(
        conform(make_raw_trips_df(spark, trip())), loaded_at, [add_fare_per_mile]
    )
    assert fact_df.select("fare_per_mile", "loaded_at").first() == (5, loaded_at)
