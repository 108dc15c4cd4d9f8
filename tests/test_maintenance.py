"""Idempotency tests for deduplication, reset, quarantine and the daily summary merge."""

import pytest

from tests.builders import (
    make_raw_trips_df,
    make_fact_df,
    make_fact_row,
    trip,
    make_zones_df,
)
from tests.comparison import collect_sorted_rows
from tests.faults import reopen_warehouse, stopped_at
from tripmart.errors import VerificationError
from tripmart.operators.locations import dim_location
from tripmart.plans import daily_summary, maintenance, staging
from tripmart.schemas import DAILY_SUMMARY, FACT_TRIPS, QUARANTINE
from tripmart.sources.records import conform
from tripmart.warehouse import MonthlyTable


def test_repair_rewrites_only_partitions_with_duplicates_after_interruption(
    spark, warehouse
):
    duplicate_row = make_fact_row(trip_id="replayed", fare=7)
    warehouse.import_fact(
        make_fact_df(
            spark,
            *[duplicate_row] * 3,
            make_fact_row(),
            make_fact_row(),
            make_fact_row(pickup_date_key=20240201)
        )
    )
    distinct_rows = set(collect_sorted_rows(warehouse.fact.read()))
    february_dir = warehouse.fact.folder_of(202402)

    with stopped_at(MonthlyTable, "publish"):
        maintenance.remove_replayed_trips(warehouse)
    warehouse = reopen_warehouse(warehouse)
    first_run, second_run = (
        collect_sorted_rows(maintenance.remove_replayed_trips(warehouse))
        for _ in range(2)
    )

    assert first_run == [(202401, 5, 3, 2, 14.0), (202402, 1, 1, 0, 0.0)]
    assert second_run == [(202401, 3, 3, 0, 0.0), (202402, 1, 1, 0, 0.0)]
    assert set(collect_sorted_rows(warehouse.fact.read())) == distinct_rows
    assert warehouse.fact.folder_of(202402) == february_dir


@pytest.mark.parametrize("difference", [{"fare": 99}, {"pickup_date_key": 20240201}])
def test_repair_raises_on_conflicting_rows_with_same_trip_id(
    spark, warehouse, difference
):
    warehouse.import_fact(
        make_fact_df(
            spark, make_fact_row(trip_id="x"), make_fact_row(trip_id="x", **difference)
        )
    )
    with pytest.raises(VerificationError):
        maintenance.remove_replayed_trips(warehouse)
    assert warehouse.fact.read().count() == 2


def test_reset_preserves_dimensions_and_schema_and_is_idempotent(spark, warehouse):
    warehouse.import_fact(
        make_fact_df(spark, make_fact_row(), make_fact_row(pickup_date_key=20711301))
    )
    warehouse.locations.replace(dim_location(make_zones_df(spark)))
    staging.stage_trips(
        warehouse, [make_raw_trips_df(spark, trip(202401), trip(202402))]
    )
    expected_dim_row = ("dim_location", "kept", 4, 4, None, None)

    assert collect_sorted_rows(
        maintenance.purge_staging(warehouse, [202401, 209901])
    ) == [("staging_202401", "dropped", 1, 0, None, None)]
    assert collect_sorted_rows(maintenance.reset_warehouse(warehouse)) == [
        expected_dim_row,
        ("fact_trips", "emptied", 2, 0, 20240115, 20711301),
        ("staging_202402", "dropped", 1, 0, None, None),
    ]
    warehouse = reopen_warehouse(warehouse)
    assert collect_sorted_rows(maintenance.reset_warehouse(warehouse)) == [
        expected_dim_row,
        ("fact_trips", "kept", 0, 0, None, None),
    ]
    assert warehouse.fact.read().columns == FACT_TRIPS.column_names


def test_quarantine_retains_full_records_until_month_is_corrected(spark, warehouse):
    invalid_df = make_raw_trips_df(
        spark, trip(202401, fare_amount=-1), trip(202402, seconds=0)
    )
    for _ in range(2):
        rejects_df = maintenance.quarantine_rejects(warehouse, invalid_df)
        assert collect_sorted_rows(
            rejects_df.select(invalid_df.columns)
        ) == collect_sorted_rows(invalid_df)

    maintenance.quarantine_rejects(warehouse, make_raw_trips_df(spark, trip(202401)))
    remaining_df = warehouse.table(QUARANTINE).read().select("source_month", "reason")
    assert collect_sorted_rows(remaining_df) == [(202402, "too_short")]


def test_summary_merge_rewrites_only_incoming_months(spark, warehouse):
    date_keys = (20240115, 20240116, 20240215, 20240315)
    fact_df = make_fact_df(
        spark, *(make_fact_row(pickup_date_key=key) for key in date_keys)
    )
    daily_summary.build_daily_summary(warehouse, fact_df)
    march_dir = warehouse.table(DAILY_SUMMARY).folder_of(202403)
    incoming_df = conform(
        make_raw_trips_df(
            spark, trip(), trip(pulocationid=0), trip(202402, fare_amount=0)
        )
    )

    def run_merge():
        daily_summary.merge_daily_summary(warehouse, incoming_df)
        return collect_sorted_rows(daily_summary.read_daily_summary(warehouse))

    first_run = run_merge()
    assert first_run == [
        (20240115, -1, 1, 12.5, "inserted"),
        (20240115, 1, 1, 12.5, "updated"),
        (20240315, 1, 1, 10.0, "kept"),
    ]
    assert [row[:4] for row in run_merge()] == [row[:4] for row in first_run]
    assert warehouse.table(DAILY_SUMMARY).folder_of(202403) == march_dir
