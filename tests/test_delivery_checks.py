"""Tests for data quality checks on landing files, using hand-calculated expected results."""

import math
from datetime import datetime

import pytest

from tests.builders import make_raw_trips_df, file_name, write_landing_file, trip
from tests.comparison import collect_sorted_rows
from tripmart.plans.maintenance import quarantine_rejects
from tripmart.quality import delivery_checks
from tripmart.quality.column_profiles import profile_columns
from tripmart.schemas import DROPOFF, PICKUP
from tripmart.sources.landing import read_landing
from tripmart.sources.records import union_raw_deliveries

JANUARY, FEBRUARY, MARCH = map(file_name, (202401, 202402, 202403))


@pytest.fixture
def three_months(spark, tmp_path):
    """Return one January trip delivered three times and reversed twice, plus two other trips."""
    pickup_time = datetime(2024, 1, 31, 23)

    def make_january_trip(month, fare):
        return trip(month, pickup=pickup_time, fare_amount=fare)

    write_landing_file(
        tmp_path,
        make_january_trip(202401, 10),
        make_january_trip(202401, -10),
        make_january_trip(202401, 10),
    )
    write_landing_file(
        tmp_path, trip(202402, fare_amount=40), make_january_trip(202402, -10)
    )
    write_landing_file(
        tmp_path, make_january_trip(202403, 10), *[trip(202403, fare_amount=7)] * 2
    )
    return union_raw_deliveries(read_landing(spark, str(tmp_path)))


def test_kth_reversal_matches_kth_original_across_files(three_months):
    assert collect_sorted_rows(delivery_checks.fare_reversals(three_months)) == [
        (1, 202401, 0, 10.0, JANUARY, JANUARY),
        (1, 202402, 2, 10.0, FEBRUARY, JANUARY),
    ]


def test_duplicates_report_first_and_last_source_file(three_months):
    assert collect_sorted_rows(delivery_checks.repeated_records(three_months)) == [
        (0, 0, 3, 202401, 202403, JANUARY, MARCH),
        (1, 1, 2, 202401, 202402, JANUARY, FEBRUARY),
        (1, 2, 2, 202403, 202403, MARCH, MARCH),
    ]


def test_reversal_does_not_affect_same_row_index_in_other_files(three_months):
    assert collect_sorted_rows(delivery_checks.overstated_revenue(three_months)) == [
        (202401, 2, 2, 0, 20.0, 20.0, 0.0, 0.0),
        (202402, 1, 0, 0, 40.0, 0.0, 0.0, 40.0),
        (202403, 2, 0, 1, 14.0, 0.0, 7.0, 7.0),
    ]


def test_excess_and_null_key_reversals_are_unmatched(spark):
    keyed_trips = [trip(fare_amount=fare) for fare in (-5, 5, -5)]
    null_key_trips = [trip(fare_amount=fare, vendorid=None) for fare in (5, -5)]
    pairs_df = delivery_checks.fare_reversals(
        make_raw_trips_df(spark, *keyed_trips, *null_key_trips)
    )
    assert collect_sorted_rows(pairs_df.select("reversal_row", "original_row")) == [
        (0, 1),
        (2, None),
        (4, None),
    ]


def test_null_nan_and_zero_are_distinct_but_signed_zeros_are_equal(spark):
    tips = (None, None, math.nan, math.nan, 0.0, -0.0)
    raw_df = make_raw_trips_df(spark, *(trip(tip_amount=tip) for tip in tips))
    duplicates_df = delivery_checks.repeated_records(union_raw_deliveries([raw_df]))
    assert collect_sorted_rows(duplicates_df.select("first_row", "last_row")) == [
        (0, 1),
        (2, 3),
        (4, 5),
    ]
    profile_df = profile_columns([raw_df]).filter("column_name = 'tip_amount'")
    assert collect_sorted_rows(profile_df) == [
        ("current", 202401, "tip_amount", "double", 6, 2, 2, 1, 0.0, 0.0)
    ]

    archived_at = datetime(2024, 3, 1)
    archived_trips = (
        trip(tip_amount=tip, archived_at=archived_at)
        for tip in (math.nan, 0.0, 0.0, 0.0)
    )
    archive_df = union_raw_deliveries(
        [make_raw_trips_df(spark, *archived_trips, archived_at="timestamp_ntz")],
        ["archived_at"],
    )
    comparison_df = delivery_checks.compare_file_copies(
        archive_df, union_raw_deliveries([raw_df])
    )
    assert collect_sorted_rows(comparison_df) == [(202401, archived_at, 4, 6, 3, 1, 3)]


def test_quarantine_preserves_raw_values(spark, warehouse):
    # The unparseable timestamp is synthetic.
    timestamps = {PICKUP: "around noon", DROPOFF: "2024-01-15 12:10:00"}
    raw_df = make_raw_trips_df(
        spark, trip(extra=math.nan, **timestamps), **dict.fromkeys(timestamps, "string")
    )
    quarantined_row = quarantine_rejects(
        warehouse, union_raw_deliveries([raw_df])
    ).first()
    assert math.isnan(quarantined_row.extra) and quarantined_row.tip_amount is None
    assert (quarantined_row.pickup_text, quarantined_row.dropoff_text) == (
        "around noon",
        None,
    )
