"""Tests comparing every query that has an exact result with its DuckDB SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tripmart.operators import check_sql as operators_sql
from tripmart.operators import queries as operators
from tripmart.plans import check_sql as plans_sql
from tripmart.plans import queries as plans
from tripmart.quality import check_sql as quality_sql
from tripmart.quality import queries as quality
from tripmart.reports import check_sql as reports_sql
from tripmart.reports import queries as reports
from tripmart.sources import check_sql as sources_sql
from tripmart.sources import queries as sources
from tripmart.streaming import check_sql as streaming_sql
from tripmart.streaming import queries as streaming

# Row order is also compared for these queries.
ORDERED_QUERIES = {
    reports.executive_zones: reports_sql.EXECUTIVE_ZONES,
    reports.raw_to_top_zones: reports_sql.BUSIEST_LANDED_ZONES,
    reports.demand_heatmap: reports_sql.DEMAND_HEATMAP,
    reports.revenue_by_zone: reports_sql.REVENUE_BY_ZONE,
    reports.revenue_by_vendor: reports_sql.REVENUE_BY_VENDOR,
    reports.efficiency_by_zone: reports_sql.EFFICIENCY_BY_ZONE,
    reports.spatial_flow: reports_sql.SPATIAL_FLOW,
    reports.passenger_distribution: reports_sql.PASSENGER_DISTRIBUTION,
    reports.payment_analysis: reports_sql.PAYMENT_ANALYSIS,
    reports.payment_by_rate: reports_sql.PAYMENT_BY_RATE,
    reports.vendor_performance: reports_sql.VENDOR_PERFORMANCE,
    reports.daily_trends: reports_sql.DAILY_TRENDS,
    reports.weekend_vs_weekday: reports_sql.WEEKEND_VS_WEEKDAY,
    reports.monthly_trends: reports_sql.MONTHLY_TRENDS,
    reports.seasonal_trends: reports_sql.SEASONAL_TRENDS,
    reports.top_revenue_days: reports_sql.TOP_REVENUE_DAYS,
    reports.month_over_month: reports_sql.MONTH_OVER_MONTH,
    reports.top_pickup_zones: reports_sql.TOP_PICKUP_ZONES,
    reports.top_dropoff_zones: reports_sql.TOP_DROPOFF_ZONES,
    reports.popular_routes: reports_sql.POPULAR_ROUTES,
    reports.airport_trips: reports_sql.AIRPORT_TRIPS,
    reports.payment_share: reports_sql.PAYMENT_SHARE,
    reports.vendor_comparison: reports_sql.VENDOR_COMPARISON,
    reports.rate_code_share: reports_sql.RATE_CODE_SHARE,
    reports.passenger_share: reports_sql.PASSENGER_SHARE,
    reports.distance_band_efficiency: reports_sql.DISTANCE_BAND_EFFICIENCY,
    reports.vw_trip_summary_by_date: reports_sql.TRIP_SUMMARY_BY_DATE,
    reports.vw_trip_summary_by_location: reports_sql.TRIP_SUMMARY_BY_LOCATION,
    reports.vw_payment_analysis: reports_sql.PAYMENT_SUMMARY,
    quality.table_row_counts: quality_sql.TABLE_ROW_COUNTS,
    quality.data_completeness: quality_sql.DATA_COMPLETENESS,
}

UNORDERED_QUERIES = {
    sources.read_trip_files: sources_sql.CONFORMED_TRIP_FILES,
    sources.read_archived_trips: sources_sql.ARCHIVED_OR_LANDED_TRIPS,
    sources.read_zone_csv: sources_sql.ZONE_FILE_ENTRIES,
    sources.profile_trips: sources_sql.FILE_PROFILES,
    operators.build_fact: operators_sql.FACT_ROWS,
    operators.dim_location: operators_sql.LOCATION_MEMBERS,
    reports.executive_kpis: reports_sql.EXECUTIVE_KPIS,
    reports.demand_summary: reports_sql.DEMAND_SUMMARY,
    reports.efficiency_summary: reports_sql.EFFICIENCY_SUMMARY,
    reports.export_report: reports_sql.REPORT_MANIFEST,
    reports.rush_hour_analysis: reports_sql.RUSH_HOUR_ANALYSIS,
    reports.business_hours_analysis: reports_sql.BUSINESS_HOURS_ANALYSIS,
    reports.zone_flow_balance: reports_sql.ZONE_FLOW_BALANCE,
    reports.peak_concurrent_trips: reports_sql.PEAK_CONCURRENT_TRIPS,
    reports.revenue_rollup: reports_sql.REVENUE_ROLLUP,
    reports.revenue_by_component: reports_sql.REVENUE_BY_COMPONENT,
    reports.vw_data_quality_orphans: reports_sql.ORPHAN_COUNTS,
    reports.publish_views: reports_sql.VIEW_SIZES,
    reports.approx_frequent_routes: reports_sql.FREQUENT_ROUTES,
    quality.trip_metrics: quality_sql.TRIP_METRICS,
    quality.fact_coverage: quality_sql.FACT_COVERAGE,
    quality.orphaned_pickup_times: quality_sql.ORPHANED_PICKUP_TIMES,
    quality.constraint_violations: quality_sql.CONSTRAINT_VIOLATIONS,
    quality.reconcile_loads: quality_sql.LOAD_RECONCILIATION,
    quality.compare_file_copies: quality_sql.FILE_COPY_DIFFERENCES,
    quality.repeated_records: quality_sql.REPEATED_RECORDS,
    quality.fare_reversals: quality_sql.FARE_REVERSALS,
    quality.overstated_revenue: quality_sql.OVERSTATED_REVENUE,
    plans.monthly_load: plans_sql.MONTHLY_LOAD_SUMMARY,
    plans.backfill_months: plans_sql.BACKFILL_SUMMARY,
    plans.retry_failed_months: plans_sql.RETRY_SUMMARY,
    plans.reprocess_months: plans_sql.REPROCESS_SUMMARY,
    plans.remove_replayed_trips: plans_sql.REPAIR_SUMMARY,
    plans.reset_warehouse: plans_sql.RESET_AUDIT,
    plans.stage_trips: plans_sql.STAGED_COUNTS,
    plans.archive_trips: plans_sql.ARCHIVED_COUNTS,
    plans.rejected_trips: plans_sql.REJECTED_RECORDS,
    plans.refresh_daily_summary: plans_sql.REFRESHED_DAILY_SUMMARY,
    plans.bootstrap_warehouse: plans_sql.BOOTSTRAPPED_TABLE_SIZES,
    plans.infer_locations: plans_sql.COMPLETED_LOCATIONS,
    plans.update_zones: plans_sql.UPDATED_ZONES,
    plans.assign_location_keys: plans_sql.COMPLETED_REGISTRY,
    plans.borough_to_county: plans_sql.LOCATIONS_WITH_COUNTIES,
    plans.load_late_trips: plans_sql.LATE_TRIP_SUMMARY,
    plans.profile_staged_columns: plans_sql.STAGED_COLUMN_PROFILES,
    plans.seed_dimension: plans_sql.SEEDED_REGISTRIES,
    streaming.stream_ingest_trips: streaming_sql.INGESTED_MONTHS,
    streaming.stream_zone_demand: streaming_sql.ZONE_DEMAND,
    streaming.stream_borough_revenue: streaming_sql.BOROUGH_REVENUE,
    streaming.stream_file_quality: streaming_sql.FILE_QUALITY,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, any_data):
    """Run all selected comparisons concurrently, since a single query leaves most cores idle."""

    def compare(query):
        reference_sql = (ORDERED_QUERIES | UNORDERED_QUERIES)[query]
        assert_matches_sql(
            query(spark, any_data),
            reference_sql,
            any_data,
            ordered=query in ORDERED_QUERIES,
        )

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    queries = dict.fromkeys(item.callspec.params["query"] for item in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {query: pool.submit(compare, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", ORDERED_QUERIES | UNORDERED_QUERIES)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


def test_wide_fact_matches_sql_and_has_load_timestamp(spark, any_data):
    fact_df = plans.build_fact_wide(spark, any_data)
    assert_matches_sql(fact_df.drop("loaded_at"), plans_sql.WIDE_FACT_ROWS, any_data)
    assert fact_df.dtypes[-2] == ("loaded_at", "timestamp_ntz")
    assert fact_df.filter("loaded_at IS NULL").isEmpty()


def test_migration_matches_sql_and_assigns_contiguous_trip_keys(spark, any_data):
    trips_df = plans.migrate_to_keyed_schema(spark, any_data)
    assert_matches_sql(
        trips_df.drop("trip_key"), plans_sql.MIGRATION_OUTCOMES, any_data
    )
    rows = trips_df.select("status", "trip_key").collect()
    keys = sorted(key for status, key in rows if status == "migrated")
    assert keys == list(range(1, len(keys) + 1))
    assert all(key is None for status, key in rows if status != "migrated")


def test_recovery_matches_sql_and_assigns_increasing_run_ids(spark, any_data):
    attempts_df = plans.recover_backfill(spark, any_data)
    assert_matches_sql(
        attempts_df.drop("run_id"), plans_sql.RECOVERY_ATTEMPTS, any_data
    )
    previous_runs = (
        spark.read.parquet(f"{any_data}/load_runs.parquet").orderBy("run_id").collect()
    )
    run_ids = [
        row.run_id
        for row in previous_runs + attempts_df.orderBy("phase", "run_id").collect()
    ]
    assert run_ids == sorted(set(run_ids))
