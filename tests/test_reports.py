"""Tests for report calculations on hand-built rows, report exports and published views."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.builders import make_fact_df, make_star_schema, make_fact_row, make_zones_df
from tests.comparison import collect_sorted_rows
from tripmart.operators.star import SummarizedStar
from tripmart.plans.dimensions import bootstrap
from tripmart.quality.warehouse_checks import data_completeness
from tripmart.reports import (
    export,
    fleet,
    geography,
    management,
    revenue,
    segments,
    trends,
    views,
)
from tripmart.sources.dataset import Dataset


def test_duplicate_rows_count_as_one_trip_but_are_included_in_sums(spark):
    star = make_star_schema(
        spark, *[make_fact_row(trip_id="twice", fare=10)] * 2, make_fact_row(fare=40)
    )
    kpis = management.executive_kpis(star).first()
    assert (kpis.total_trips, kpis.total_revenue) == (2, 60)
    assert (kpis.avg_fare_per_trip, kpis.revenue_per_trip) == (20, 30)


@pytest.mark.parametrize("sign", [1, -1])
def test_average_fare_rounds_half_away_from_zero(spark, sign):
    star = make_star_schema(
        spark, make_fact_row(fare=sign * 1.00), make_fact_row(fare=sign * 1.01)
    )
    assert management.executive_kpis(star).first().avg_fare_per_trip == sign * 1.01


def test_zones_are_grouped_by_name_and_unmatched_zones_count_only_in_total(spark):
    zones = [
        (1, "North", "Twin", None),
        (2, "North", "Twin", None),
        (3, None, None, None),
    ]
    star = make_star_schema(
        spark,
        make_fact_row(1),
        make_fact_row(2),
        make_fact_row(3),
        make_fact_row(3),
        make_fact_row(9),
        zones=zones,
    )
    assert management.executive_zones(star).collect() == [
        ("Twin", "North", 2, 20, 40),
        (None, None, 2, 20, 40),
    ]


def test_month_over_month_skips_months_without_trips(spark):
    date_keys = [20231201] * 3 + [20240301] * 2
    report_df = trends.month_over_month(
        make_star_schema(
            spark, *(make_fact_row(pickup_date_key=key) for key in date_keys)
        )
    )
    assert [row[-2:] for row in report_df.collect()] == [(None, None), (-1, -33.33)]


def test_distance_bands_include_their_lower_bound(spark):
    star = make_star_schema(
        spark, *(make_fact_row(miles=miles) for miles in (0, 0.99, 1, 4.99, 5, 10))
    )
    assert [row[:2] for row in segments.distance_band_efficiency(star).collect()] == [
        ("< 1 mile", 1),
        ("1-5 miles", 2),
        ("5-10 miles", 1),
        ("10+ miles", 1),
    ]


def test_popular_routes_require_at_least_100_trips(spark):
    star = make_star_schema(
        spark, *[make_fact_row(1, 2)] * 99, *[make_fact_row(2, 1)] * 100
    )
    routes = geography.popular_routes(star).collect()
    assert [row[:2] for row in routes] == [("Harbour", "Mill Lane")]


def test_trip_between_airports_is_classified_as_from_airport(spark):
    report_df = geography.airport_trips(
        make_star_schema(
            spark, make_fact_row(3, 4), make_fact_row(4, 1), make_fact_row(1, 3)
        )
    )
    assert [row[:2] for row in report_df.collect()] == [
        ("From Airport", 2),
        ("To Airport", 1),
    ]


def test_top_n_breaks_ties_by_name_with_nulls_last(spark):
    zones = [(1, "North", None, None), (2, "North", "b", None), (3, "North", "B", None)]
    star = make_star_schema(
        spark, make_fact_row(1), make_fact_row(2), make_fact_row(3), zones=zones
    )
    for report in (geography.top_pickup_zones, management.revenue_by_zone):
        assert [row.zone_name for row in report(star, limit=2).collect()] == ["B", "b"]


def test_rollup_distinguishes_null_borough_from_total(spark):
    zones = [(1, None, "Nowhere", None), (2, "South", "Harbour", None)]
    rollup_df = revenue.revenue_rollup(
        make_star_schema(spark, make_fact_row(1, fare=4), make_fact_row(2), zones=zones)
    )
    assert collect_sorted_rows(rollup_df) == [
        (period, *values)
        for period in ("2024", "2024-01", "2024-Q1", "all")
        for values in (
            (False, "South", 1, 10, 10),
            (False, None, 1, 4, 4),
            (True, None, 2, 14, 7),
        )
    ]


def test_revenue_by_component_reports_unreconciled_amount(spark):
    tipped_row = make_fact_row(tip_amount=Decimal(2), total_amount=Decimal(12))
    unreconciled_row = make_fact_row(total_amount=Decimal("10.50"), trip_type_key=7)
    (row,) = revenue.revenue_by_component(
        make_star_schema(spark, tipped_row, unreconciled_row, make_fact_row())
    ).collect()
    assert row == (202401, "Unknown", 2, 20, 0, 0, 2, 0, 0, 0, 0, 22.5, 0.5, 1)


def test_flow_balance_counts_each_pickup_and_dropoff_once(spark):
    trips = (
        *[make_fact_row(1, 2, trip_id="twice", dropoff_time_key=1200)] * 2,
        make_fact_row(1, -1),
    )
    assert collect_sorted_rows(
        geography.zone_flow_balance(make_star_schema(spark, *trips))
    ) == [
        (1, "Mill Lane", "Morning", 2, 0, -2),
        (2, "Harbour", "Afternoon", 0, 1, 1),
    ]


def test_completeness_counts_unknown_keys_but_not_orphan_keys(spark):
    star = make_star_schema(
        spark,
        make_fact_row(-1, 999, vendor_key=-1, source_file="a"),
        make_fact_row(1, -1),
    )
    rows = data_completeness(star).collect()
    assert [row[:6] for row in rows] == [("a", 1, 1, 1, 0, 0), (None, 1, 0, 0, 1, 0)]


def test_demand_heatmap_and_efficiency_summary_match_expected_values(spark):
    sunday_night_row = make_fact_row(
        miles=10, pickup_date_key=20240114, pickup_time_key=2345
    )
    star = make_star_schema(
        spark, sunday_night_row, make_fact_row(miles=2, trip_duration_minutes=50)
    )
    assert management.demand_heatmap(star).collect() == [
        ("Monday", 8, 1),
        ("Sunday", 23, 1),
    ]
    # Speed is total distance over total time (12 mph), not the mean per-trip speed (31.2 mph).
    assert management.efficiency_summary(star).collect() == [(30, 6, 12)]


def test_peak_concurrency_counts_overnight_overlaps_but_not_back_to_back_trips(spark):
    def timestamp_at(hours):
        return datetime(2024, 1, 1) + timedelta(hours=hours)

    intervals = [(1, 2), (2, 3), (23, 49), (23.5, 49), (60, 72), (60, 72), (80, 81)]
    rows = (
        make_fact_row(
            pickup_datetime=timestamp_at(start), dropoff_datetime=timestamp_at(end)
        )
        for start, end in intervals
    )
    assert collect_sorted_rows(
        fleet.peak_concurrent_trips(make_star_schema(spark, *rows))
    ) == [
        (date(2024, 1, 1), 4, 2, timestamp_at(23.5)),
        (date(2024, 1, 3), 2, 2, timestamp_at(48)),
        (date(2024, 1, 4), 1, 1, timestamp_at(80)),
    ]


@pytest.mark.parametrize("file_format", export.FORMATS)
def test_exported_reports_round_trip(spark, hostile_data_dir, tmp_path, file_format):
    # Synthetic zone names that exercise CSV quoting, escaping, whitespace and null handling.
    names = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "Åsk",
        "N/A",
        "#x",
    ]
    zones = [(key, name, name, None) for key, name in enumerate(names, start=3)]
    star = make_star_schema(spark, zones=zones)
    star.fact = Dataset(spark, hostile_data_dir).fact()

    result = export.export_report(star, str(tmp_path), file_format)

    for entry in result.manifest.collect():
        report_df = getattr(management, entry.report)(star)
        path = f"{result.folder}/{entry.report}"
        options = export.FORMATS[file_format]
        rows = spark.read.load(path, file_format, report_df.schema, **options).collect()
        assert rows == report_df.collect()
        assert len(rows) == entry.row_count


def test_report_failure_aborts_export_without_partial_output(
    spark, tmp_path, monkeypatch
):
    def failing_report(star):
        return star.totals().selectExpr(
            "string(raise_error('no figures today')) AS figure"
        )

    monkeypatch.setitem(export.SECTIONS, "Demand", (failing_report,))
    with pytest.raises(Exception, match="no figures today"):
        export.export_report(make_star_schema(spark, make_fact_row()), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_summarized_star_raises_for_missing_grouping_set(spark):
    summarized = SummarizedStar(
        make_star_schema(spark, make_fact_row()), [["vendor_key"], ["rate_code_key"]]
    )
    with pytest.raises(ValueError, match="no totals"):
        summarized.totals("vendor_key", "rate_code_key")


def test_session_views_are_queryable_by_name(spark):
    star = make_star_schema(spark, make_fact_row(), make_fact_row(9))
    assert collect_sorted_rows(views.publish_to_session(star)) == collect_sorted_rows(
        views.publish_to_session(star)
    )
    assert (
        spark.sql("SELECT * FROM fact_trips JOIN dim_vendor USING (vendor_key)").count()
        == 2
    )
    for name in views.VIEWS:
        assert spark.table(name).collect() == getattr(views, name)(star).collect()


def test_catalog_views_reflect_later_loads_across_sessions(spark, warehouse):
    bootstrap(warehouse, make_zones_df(spark))
    for _ in range(2):
        assert {
            row.trips_counted for row in views.publish_to_catalog(warehouse).collect()
        } == {0}
    warehouse.import_fact(make_fact_df(spark, make_fact_row(), make_fact_row()))
    view_df = spark.newSession().table(
        f"{warehouse.database}.vw_trip_summary_by_location"
    )
    assert view_df.select("zone_name", "total_trips").collect() == [("Mill Lane", 2)]
