"""Entry points that run each report against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.reports import (
    estimates,
    export,
    fleet,
    geography,
    management,
    revenue,
    segments,
    trends,
    views,
)
from tripmart.schemas import MONTHLY_SKETCHES
from tripmart.session import new_scratch_path
from tripmart.sources.dataset import Dataset
from tripmart.warehouse import Warehouse


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-level KPIs for the whole warehouse."""
    return management.executive_kpis(Dataset(spark, data_dir).star())


def executive_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pickup zones by trip count, with revenue and share of all trips."""
    return management.executive_zones(Dataset(spark, data_dir).star())


def demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips, total passengers and average passengers per trip."""
    return management.demand_summary(Dataset(spark, data_dir).star())


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts by day of week and pickup hour."""
    return management.demand_heatmap(Dataset(spark, data_dir).star())


def revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pickup zones by revenue."""
    return management.revenue_by_zone(Dataset(spark, data_dir).star())


def revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue by meter vendor."""
    return management.revenue_by_vendor(Dataset(spark, data_dir).star())


def efficiency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average duration, average distance and overall speed."""
    return management.efficiency_summary(Dataset(spark, data_dir).star())


def efficiency_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pickup zones by average speed."""
    return management.efficiency_by_zone(Dataset(spark, data_dir).star())


def spatial_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 routes by trip count."""
    return management.spatial_flow(Dataset(spark, data_dir).star())


def passenger_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and average fare by passenger count."""
    return management.passenger_distribution(Dataset(spark, data_dir).star())


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue by payment method."""
    return management.payment_analysis(Dataset(spark, data_dir).star())


def payment_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue by rate code."""
    return management.payment_by_rate(Dataset(spark, data_dir).star())


def vendor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip, revenue and passenger metrics by vendor."""
    return management.vendor_performance(Dataset(spark, data_dir).star())


def raw_to_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 10 pickup zones by trip count directly from the landed records."""
    dataset = Dataset(spark, data_dir)
    return management.busiest_landed_zones(dataset.records(), dataset.zones())


def export_report(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the management report, by default to scratch space, and return its manifest."""
    star = Dataset(spark, data_dir).star()
    return export.export_report(
        star, destination or new_scratch_path(spark, "report")
    ).manifest


def daily_trends(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return daily trip count and revenue for ``year``."""
    return trends.daily_trends(Dataset(spark, data_dir).star(), year)


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip metrics for weekdays and weekends."""
    return trends.weekend_vs_weekday(Dataset(spark, data_dir).star())


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue, average distance and total passengers by month."""
    return trends.monthly_trends(Dataset(spark, data_dir).star())


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip metrics by season, aggregated across all years."""
    return trends.seasonal_trends(Dataset(spark, data_dir).star())


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 days by revenue."""
    return trends.top_revenue_days(Dataset(spark, data_dir).star())


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics and the month-over-month change in trip count."""
    return trends.month_over_month(Dataset(spark, data_dir).star())


def rush_hour_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip count and average fare during and outside rush hours."""
    return trends.rush_hour_analysis(Dataset(spark, data_dir).star())


def business_hours_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average duration and distance during and outside business hours."""
    return trends.business_hours_analysis(Dataset(spark, data_dir).star())


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 zones by pickup count."""
    return geography.top_pickup_zones(Dataset(spark, data_dir).star())


def top_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 zones by dropoff count."""
    return geography.top_dropoff_zones(Dataset(spark, data_dir).star())


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 routes by trip count among those with at least 100 trips."""
    return geography.popular_routes(Dataset(spark, data_dir).star())


def airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize from-airport, to-airport and non-airport trips."""
    return geography.airport_trips(Dataset(spark, data_dir).star())


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals and departures by zone and time of day."""
    return geography.zone_flow_balance(Dataset(spark, data_dir).star())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each day."""
    return fleet.peak_concurrent_trips(Dataset(spark, data_dir).star())


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of trips by payment method."""
    return segments.payment_share(Dataset(spark, data_dir).star())


def vendor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip metrics across known vendors."""
    return segments.vendor_comparison(Dataset(spark, data_dir).star())


def rate_code_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of trips by rate code."""
    return segments.rate_code_share(Dataset(spark, data_dir).star())


def passenger_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of trips by passenger count, excluding unknown counts."""
    return segments.passenger_share(Dataset(spark, data_dir).star())


def distance_band_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per mile and per minute by distance band."""
    return segments.distance_band_efficiency(Dataset(spark, data_dir).star())


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and revenue by month, quarter, year and all time, per borough and overall."""
    return revenue.revenue_rollup(Dataset(spark, data_dir).star())


def revenue_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by trip type, split into fare, tips, tolls, taxes and surcharges."""
    return revenue.revenue_by_component(Dataset(spark, data_dir).star())


def vw_trip_summary_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the daily trip summary view."""
    return views.vw_trip_summary_by_date(Dataset(spark, data_dir).star())


def vw_trip_summary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the pickup zone summary view."""
    return views.vw_trip_summary_by_location(Dataset(spark, data_dir).star())


def vw_payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the payment method summary view."""
    return views.vw_payment_analysis(Dataset(spark, data_dir).star())


def vw_data_quality_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows whose vendor, zone or payment key has no matching dimension row."""
    return views.vw_data_quality_orphans(Dataset(spark, data_dir).star())


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and reporting views as temp views; return counts per reporting view."""
    return views.publish_to_session(Dataset(spark, data_dir).star())


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of fare and duration by pickup zone."""
    return estimates.trip_percentiles(Dataset(spark, data_dir).star())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct trips and routes per period."""
    sketch_table = Warehouse.scratch(spark).table(MONTHLY_SKETCHES)
    estimates.store_monthly_sketches(Dataset(spark, data_dir).star(), sketch_table)
    return estimates.distinct_counts(sketch_table.read())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of the raw records, before any cleaning."""
    return estimates.frequent_routes(Dataset(spark, data_dir).table("trip_records"))
