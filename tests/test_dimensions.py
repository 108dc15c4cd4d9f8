"""Tests for building, seeding and updating dimension tables."""

from datetime import date, timedelta

import pytest

from tests.builders import ZONES, make_fact_df, make_df, make_fact_row, make_zones_df
from tests.comparison import collect_sorted_rows
from tests.faults import reopen_warehouse, stopped_at
from tripmart.functions.expressions import derive_columns
from tripmart.operators import calendar, locations, star
from tripmart.plans import dimensions
from tripmart.plans.dimensions import SeedMode
from tripmart.quality.warehouse_checks import table_row_counts
from tripmart.schemas import (
    DIM_DATE,
    DIM_TIME,
    DIMENSIONS,
    FACT_TRIPS,
    LOCATION_REGISTRY,
)


def test_dim_date_matches_standard_library(spark):
    seasons = ("Winter", "Spring", "Summer", "Fall")
    days = (date(2018, 1, 1) + timedelta(offset) for offset in range(4748))
    assert collect_sorted_rows(calendar.dim_date(spark)) == [
        (
            *(
                int(f"{day:%Y%m%d}"),
                day,
                day.year,
                (day.month + 2) // 3,
                day.month,
                day.day,
            ),
            *(day.weekday(), day.isocalendar().week, f"{day:%A}", f"{day:%B}"),
            *(seasons[day.month % 12 // 3], day.weekday() >= 5, False),
        )
        for day in days
    ]


def test_dim_date_supports_custom_week_start_and_empty_range(spark):
    sunday = date(2024, 1, 7)
    assert calendar.dim_date(spark, sunday, sunday, "Sunday").first().day_of_week == 0
    assert calendar.dim_date(spark, sunday, date(2024, 1, 1)).isEmpty()


def test_dim_time_labels_change_at_hour_boundaries(spark):
    labels_by_key = {
        row.time_key: row[3:] for row in calendar.dim_time(spark).collect()
    }
    assert len(labels_by_key) == 96
    assert labels_by_key[0] == (12, "AM", "Night", False, False)
    assert labels_by_key[845] == (8, "AM", "Morning", False, True)
    assert labels_by_key[900] == (9, "AM", "Morning", True, False)
    assert labels_by_key[1200] == (12, "PM", "Afternoon", True, False)
    assert labels_by_key[1700] == (5, "PM", "Evening", False, True)
    assert labels_by_key[2100] == (9, "PM", "Night", False, False)
    assert (
        calendar.dim_time(spark, rush_hours=range(7, 10)).filter("is_rush_hour").count()
        == 12
    )


def test_airport_zones_are_configurable(spark):
    locations_df = locations.dim_location(
        make_zones_df(spark), airport_zones=["Airports"]
    )
    assert collect_sorted_rows(
        locations_df.filter("is_airport").select("location_key")
    ) == [(3,)]


@pytest.mark.parametrize("spec", DIMENSIONS, ids=lambda spec: spec.name)
def test_dimensions_match_declared_schema(spark, spec):
    dimension_df = star.standard_dimension(spec, make_zones_df(spark))
    assert dimension_df.dtypes == list(spec.column_types.items())


def test_bootstrap_declares_comments_and_partitioning(spark, warehouse):
    dimensions.bootstrap(warehouse, make_zones_df(spark))
    for spec in (FACT_TRIPS, *DIMENSIONS):
        table_name = warehouse.table(spec).name
        columns = spark.catalog.listColumns(table_name)
        assert spark.catalog.getTable(table_name).description == spec.comment
        assert [(c.name, c.dataType, c.description) for c in columns] == list(
            spec.fields
        )
        assert (
            next((c.name for c in columns if c.isPartition), None)
            == spec.partition_column
        )


def test_bootstrap_resumes_after_interruption_and_skips_populated_dimensions(
    spark, warehouse
):
    warehouse.table(DIM_TIME).replace(calendar.dim_time(spark).filter("hour = 0"))
    with stopped_at(star, "dim_location"):
        dimensions.bootstrap(warehouse, make_zones_df(spark))

    warehouse = reopen_warehouse(warehouse)
    dimensions.bootstrap(warehouse, make_zones_df(spark))

    row_counts = dict(table_row_counts(warehouse.star(), DIMENSIONS).collect())
    assert (
        row_counts["dim_time"],
        row_counts["dim_location"],
        row_counts["dim_date"],
    ) == (4, len(ZONES), 4748)


@pytest.mark.parametrize(
    ("mode", "names"),
    [(SeedMode.IF_EMPTY, ["Old"]), (SeedMode.ABSENT_KEYS, ["Old", "Harbour"])],
)
def test_seeding_does_not_overwrite_existing_members(spark, warehouse, mode, names):
    table = warehouse.locations
    for zones in ([(1, None, "Old", None)], ZONES[:2], ZONES[:2]):
        seed_df = locations.dim_location(make_zones_df(spark, zones))
        dimensions.seed_dimension(table, seed_df, "location_key", mode)
    assert [row[1] for row in collect_sorted_rows(table.read())] == names


def test_extend_dim_date_appends_only_missing_dates(warehouse):
    assert (
        dimensions.extend_dim_date(warehouse, date(2024, 1, 10), date(2024, 1, 19))
        == 10
    )
    initial_files = set(warehouse.table(DIM_DATE).read().inputFiles())
    assert (
        dimensions.extend_dim_date(warehouse, date(2024, 1, 1), date(2024, 1, 31)) == 21
    )
    assert (
        dimensions.extend_dim_date(warehouse, date(2024, 1, 1), date(2024, 1, 31)) == 0
    )

    extended_df = reopen_warehouse(warehouse).table(DIM_DATE).read()
    assert extended_df.count() == 31
    assert initial_files < set(extended_df.inputFiles())


def test_inferred_members_are_added_once_and_exclude_sentinel_keys(spark, warehouse):
    fact_df = make_fact_df(
        spark, make_fact_row(300, 264), make_fact_row(-1, 300), make_fact_row(265, 7)
    )
    assert [dimensions.infer_locations(warehouse, fact_df) for _ in range(2)] == [2, 0]
    assert [row[:3] for row in collect_sorted_rows(warehouse.locations.read())] == [
        (7, "Zone 7", "Unknown"),
        (300, "Zone 300", "Unknown"),
    ]


def test_zone_upsert_updates_inferred_members_and_preserves_manual_values(
    spark, warehouse
):
    dimensions.infer_locations(warehouse, make_fact_df(spark, make_fact_row(3, 9)))
    warehouse.locations.replace(
        derive_columns(warehouse.locations.read(), latitude="1.5D")
    )
    for _ in range(2):
        dimensions.update_zones(warehouse, make_zones_df(spark, ZONES[1:3]))
    assert collect_sorted_rows(
        warehouse.locations.read().select("zone_name", "is_airport", "latitude")
    ) == [
        ("Airfield", True, 1.5),
        ("Harbour", False, None),
        ("Zone 9", False, 1.5),
    ]


def test_surrogate_keys_are_assigned_sequentially_in_id_order(spark, warehouse):
    def register_locations(*ids):
        ids_df = make_df(
            spark, {"location_id": "bigint"}, [{"location_id": n} for n in ids]
        )
        return dimensions.assign_location_keys(warehouse, ids_df)

    assert [
        register_locations(2**50, 9),
        register_locations(2**40, 9, 5),
        register_locations(5),
    ] == [2, 2, 0]
    registry_df = warehouse.table(LOCATION_REGISTRY).read()
    assert [row[:2] for row in collect_sorted_rows(registry_df)] == [
        (1, 9),
        (2, 2**50),
        (3, 5),
        (4, 2**40),
    ]


def test_borough_to_county_mapping_is_not_transitive(spark, warehouse):
    dimensions.update_zones(warehouse, make_zones_df(spark))
    counties_df = spark.createDataFrame(
        [("North", "South"), ("South", "Bay")], ["borough", "county"]
    )
    dimensions.borough_to_county(warehouse, counties_df)
    boroughs_df = warehouse.locations.read().select("location_key", "borough")
    assert collect_sorted_rows(boroughs_df) == [
        (1, "South"),
        (2, "Bay"),
        (3, "Bay"),
        (4, "West"),
    ]
