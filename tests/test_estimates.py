"""Tests comparing approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

from tests.builders import make_star_schema, make_fact_row
from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tripmart.functions.check_sql import DATED_TRIPS
from tripmart.reports import estimates, queries
from tripmart.schemas import MONTHLY_SKETCHES

SORTED_VALUES_SQL = """
SELECT pickup_location_key, list_sort(list(CAST(fare_amount AS DOUBLE))),
       list_sort(list(trip_duration_minutes))
FROM warehouse_trips GROUP BY 1 ORDER BY 1"""

EXACT_COUNTS_SQL = f"""
SELECT period, count(*), count(DISTINCT trip_id),
       count(DISTINCT (pickup_location_key, dropoff_location_key))
FROM (SELECT *, unnest([strftime(full_date, '%Y-%m'), strftime(full_date, '%Y'), 'all']) AS period
      FROM {DATED_TRIPS})
GROUP BY 1 ORDER BY 1"""


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, any_data):
    approx_rows = collect_sorted_rows(queries.approx_trip_percentiles(spark, any_data))
    exact_rows = fetch_sql_rows(SORTED_VALUES_SQL, any_data)
    for row, (zone, fares, durations) in zip(approx_rows, exact_rows, strict=True):
        assert row[:2] == (zone, len(fares))
        for values, approx_values in ((fares, row[2:5]), (durations, row[5:])):
            assert list(approx_values) == sorted(approx_values)
            tolerance = len(values) / estimates.PERCENTILE_ACCURACY + 1
            for percentile, estimate in zip(
                estimates.PERCENTILES, approx_values, strict=True
            ):
                min_rank = bisect_left(values, estimate) + 1
                max_rank = bisect_right(values, estimate)
                assert min_rank <= max_rank
                assert (
                    min_rank - tolerance
                    <= percentile / 100 * len(values)
                    <= max_rank + tolerance
                )


def test_distinct_counts_are_within_three_percent(spark, any_data):
    approx_rows = collect_sorted_rows(queries.approx_distinct_counts(spark, any_data))
    for row, exact_row in zip(
        approx_rows, fetch_sql_rows(EXACT_COUNTS_SQL, any_data), strict=True
    ):
        assert row[:2] == exact_row[:2]
        for estimate, exact_count in zip(row[2:], exact_row[2:], strict=True):
            assert abs(estimate - exact_count) <= max(0.03 * exact_count, 1)


def test_sketches_are_overwritten_per_month_and_merge_across_months(spark, warehouse):
    table = warehouse.table(MONTHLY_SKETCHES)
    for date_key, trip_count in ((20240101, 9), (20240201, 2), (20240101, 3)):
        rows = (
            make_fact_row(pickup_date_key=date_key, trip_id=f"{date_key}-{n}")
            for n in range(trip_count)
        )
        estimates.store_monthly_sketches(make_star_schema(spark, *rows), table)
    assert collect_sorted_rows(estimates.distinct_counts(table.read())) == [
        ("2024", 5, 5, 1),
        ("2024-01", 3, 3, 1),
        ("2024-02", 2, 2, 1),
        ("all", 5, 5, 1),
    ]
