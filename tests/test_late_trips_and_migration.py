"""Idempotency and recovery tests for late-arriving trips, surrogate keys and migration."""

from datetime import datetime

import pytest

from tests.builders import (
    make_raw_trips_df,
    make_fact_df,
    make_fact_row,
    trip,
    make_zones_df,
)
from tests.comparison import collect_sorted_rows
from tests.faults import stopped_at
from tripmart.errors import InvalidInputError
from tripmart.plans import dimensions, loading, migration
from tripmart.plans.dimensions import SeedMode
from tripmart.plans.late_trips import load_late_trips
from tripmart.schemas import KEYED_TRIPS, LOCATION_REGISTRY
from tripmart.warehouse import MonthlyTable, Warehouse


def test_late_trip_load_is_idempotent_and_skips_redelivered_trips(spark, warehouse):
    january_pickup = datetime(2024, 1, 31, 23)
    redelivered_trips = [
        trip(month, pickup=january_pickup, fare_amount=1) for month in (202401, 202402)
    ]
    late_trips = [
        trip(month, pickup=january_pickup, fare_amount=10)
        for month in (202402, 202402, 202403)
    ]
    other_trips = [trip(202402), trip(202402, pickup=datetime(2023, 12, 1))]
    deliveries = [
        make_raw_trips_df(spark, *redelivered_trips, *late_trips, *other_trips)
    ]
    with pytest.raises(InvalidInputError, match="202401"):
        load_late_trips(warehouse, deliveries)
    loading.backfill(warehouse, deliveries, 202401, 202403)
    february_files = set(warehouse.fact.read([202402]).inputFiles())

    first_run, second_run = (
        collect_sorted_rows(load_late_trips(warehouse, deliveries)) for _ in range(2)
    )

    unchanged_rows = [(202402, 1, 0, 0, 0, 1, 12.5), (202403, 0, 0, 0, 0, 0, 0.0)]
    assert first_run == [(202401, 1, 4, 2, 2, 3, 21.0), *unchanged_rows]
    assert second_run == [(202401, 3, 4, 2, 2, 3, 21.0), *unchanged_rows]
    assert set(warehouse.fact.read([202402]).inputFiles()) == february_files


@pytest.mark.parametrize("mode", SeedMode)
@pytest.mark.parametrize("registered", [0, 2])
def test_seeded_members_get_unique_surrogate_keys(spark, warehouse, mode, registered):
    dimensions.assign_location_keys(
        warehouse, spark.range(registered).toDF("location_id")
    )
    dimensions.seed_registry(warehouse, make_zones_df(spark), mode)
    dimensions.assign_location_keys(warehouse, spark.range(6).toDF("location_id"))
    keys_df = warehouse.table(LOCATION_REGISTRY).read().select("location_key")
    assert collect_sorted_rows(keys_df) == [(key,) for key in range(1, 7)]


def test_migration_resumes_after_interruption_and_adds_only_new_trips(
    spark, warehouse, tmp_path
):
    trips = [
        *[make_fact_row(9, -1, trip_id="a")] * 2,
        make_fact_row(trip_id="b", vendor_key=6, rate_code_key=0),
    ]
    dimensions.bootstrap(warehouse, make_zones_df(spark))
    warehouse.import_fact(make_fact_df(spark, *trips))
    destination = Warehouse(spark, str(tmp_path / "keyed"))

    def run_migration():
        return [
            row[:5]
            for row in collect_sorted_rows(migration.migrate(warehouse, destination))
        ]

    with stopped_at(MonthlyTable, "publish", after=True):
        run_migration()
    initial_files = destination.table(KEYED_TRIPS).read().inputFiles()
    expected = [("a", "migrated", 1, 2, 1), ("b", "fk_vendor", None, None, None)]
    assert run_migration() == expected
    assert destination.table(KEYED_TRIPS).read().inputFiles() == initial_files

    warehouse.import_fact(make_fact_df(spark, *trips, make_fact_row(5, 9, trip_id="c")))
    assert run_migration() == [*expected, ("c", "migrated", 2, 3, 2)]
