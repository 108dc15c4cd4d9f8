"""The 13 tables of the management report.

Trip counts are deduplicated, while sums and averages include every fact row. Averages and ratios
are rounded to two decimal places. Zones are grouped by name, combining IDs with the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, aliased_columns
from tripmart.functions.numbers import percentage, rounded_ratio
from tripmart.functions.times import hour_from_time_key
from tripmart.operators.cleaning import build_fact
from tripmart.operators.locations import (
    dim_location,
    missing_locations,
    used_location_ids,
)
from tripmart.operators.star import (
    DROPOFF_ZONE,
    PAYMENT,
    PICKUP_DAY,
    PICKUP_TIME,
    PICKUP_ZONE,
    RATE,
    VENDOR,
    Star,
    roll_up_totals,
)
from tripmart.reports.figures import REVENUE, order_by_metric
from tripmart.schemas import DIM_LOCATION
from tripmart.session import checkpoint

_MEAN_FARE = rounded_ratio("fare", "records")
_MEAN_DISTANCE = rounded_ratio("miles", "records")
_MEAN_DURATION = rounded_ratio("minutes", "records")
_MEAN_PASSENGERS = rounded_ratio("riders", "records")
_REVENUE_PER_TRIP = rounded_ratio("fare", "trips")
_SPEED_MPH = rounded_ratio("60 * miles", "minutes")
_SHARE_OF_ROWS = percentage("trips", "sum(records) OVER ()")


def executive_kpis(star: Star) -> DataFrame:
    """Return top-level KPIs for the whole warehouse."""
    return star.totals().select(
        *aliased_columns(
            total_trips="trips",
            total_revenue=REVENUE,
            total_passengers="riders",
            avg_duration=_MEAN_DURATION,
            avg_distance=_MEAN_DISTANCE,
            avg_fare_per_trip=_MEAN_FARE,
            revenue_per_trip=_REVENUE_PER_TRIP,
        )
    )


def executive_zones(star: Star, limit: int = 10) -> DataFrame:
    """Return the top pickup zones by trip count.

    Percentages are relative to all fact rows, including those with unknown zones.
    """
    return _busiest_zones(
        star.totals(PICKUP_ZONE.key), star.dimension(DIM_LOCATION), limit
    )


def busiest_landed_zones(
    records: DataFrame, zones: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute :func:`executive_zones` from conformed records in one scan, without loading them.

    Zones missing from the lookup get the same placeholder names that a load would assign.
    """
    star = Star.of(build_fact(records), zones, unique_ids=True)
    totals = checkpoint(star.totals(PICKUP_ZONE.key))
    known_locations = dim_location(zones.filter("location_id > 0"))
    placeholders = missing_locations(
        known_locations, used_location_ids(totals, PICKUP_ZONE.key)
    )
    return _busiest_zones(totals, known_locations.unionByName(placeholders), limit)


def demand_summary(star: Star) -> DataFrame:
    """Return total trips, total passengers and average passengers per trip."""
    return star.totals().select(
        *aliased_columns(
            total_trips="trips",
            total_passengers="riders",
            avg_passengers_per_trip=_MEAN_PASSENGERS,
        )
    )


def demand_heatmap(star: Star) -> DataFrame:
    """Return trip counts by day of week and pickup hour, starting with Monday."""
    date_time_totals = star.totals(PICKUP_DAY.key, PICKUP_TIME.key).join(
        star.members(PICKUP_DAY), PICKUP_DAY.key
    )
    enriched = derive_columns(
        date_time_totals,
        weekday="weekday(full_date)",
        hour=hour_from_time_key(PICKUP_TIME.key),
    )
    return (
        roll_up_totals(enriched, "weekday", "day_name", "hour")
        .orderBy("weekday", "hour")
        .selectExpr("day_name", "hour", "trips AS trip_count")
    )


def revenue_by_zone(star: Star, limit: int = 10) -> DataFrame:
    """Return the top pickup zones by revenue."""
    report = roll_up_totals(star.by(PICKUP_ZONE), "pickup_zone_name").select(
        *aliased_columns(
            zone_name="pickup_zone_name",
            trip_count="trips",
            total_revenue=REVENUE,
            avg_fare=_MEAN_FARE,
            revenue_per_mile=rounded_ratio("fare", "miles"),
        )
    )
    return order_by_metric(report, "total_revenue", "zone_name").limit(limit)


def revenue_by_vendor(star: Star) -> DataFrame:
    """Return trip count and revenue by meter vendor, including the unknown vendor."""
    report = star.by(VENDOR).select(
        "vendor_name",
        "trips",
        *aliased_columns(
            total_revenue=REVENUE,
            avg_fare=_MEAN_FARE,
            revenue_per_trip=_REVENUE_PER_TRIP,
        ),
    )
    return order_by_metric(report, "total_revenue", "vendor_name")


def efficiency_summary(star: Star) -> DataFrame:
    """Return average duration, average distance and overall speed (total miles / total hours)."""
    return star.totals().select(
        *aliased_columns(
            avg_duration_min=_MEAN_DURATION,
            avg_distance_miles=_MEAN_DISTANCE,
            avg_speed_mph=_SPEED_MPH,
        )
    )


def efficiency_by_zone(star: Star, limit: int = 10) -> DataFrame:
    """Return the top pickup zones by average speed, with no minimum trip count."""
    report = roll_up_totals(star.by(PICKUP_ZONE), "pickup_zone_name").select(
        *aliased_columns(
            zone_name="pickup_zone_name",
            avg_duration=_MEAN_DURATION,
            avg_distance=_MEAN_DISTANCE,
            avg_speed=_SPEED_MPH,
        )
    )
    return order_by_metric(report, "avg_speed", "zone_name").limit(limit)


def spatial_flow(star: Star, limit: int = 10) -> DataFrame:
    """Return the top routes by trip count, including intra-zone routes."""
    routes = roll_up_totals(
        star.by(PICKUP_ZONE, DROPOFF_ZONE), "pickup_zone_name", "dropoff_zone_name"
    )
    report = routes.select(
        *aliased_columns(
            pickup_zone="pickup_zone_name",
            dropoff_zone="dropoff_zone_name",
            trip_count="trips",
            avg_duration=_MEAN_DURATION,
            avg_distance=_MEAN_DISTANCE,
            total_revenue=REVENUE,
        )
    )
    return order_by_metric(report, "trip_count", "pickup_zone", "dropoff_zone").limit(
        limit
    )


def passenger_distribution(star: Star) -> DataFrame:
    """Return trip count and average fare by passenger count, where 0 means unknown."""
    metrics = aliased_columns(
        trip_count="trips", pct_total=_SHARE_OF_ROWS, avg_revenue=_MEAN_FARE
    )
    totals = star.totals("passenger_count")
    return totals.select("passenger_count", *metrics).orderBy("passenger_count")


def payment_analysis(star: Star) -> DataFrame:
    """Return trip count and revenue by payment method."""
    report = roll_up_totals(star.by(PAYMENT), "payment_name", "is_electronic").select(
        "payment_name",
        "trips",
        *aliased_columns(total_revenue=REVENUE, avg_fare=_MEAN_FARE),
        "is_electronic",
    )
    return order_by_metric(report, "total_revenue", "payment_name")


def payment_by_rate(star: Star) -> DataFrame:
    """Return trip count and revenue by rate code."""
    report = star.by(RATE).select(
        "rate_code_desc",
        "trips",
        *aliased_columns(total_revenue=REVENUE, avg_fare=_MEAN_FARE),
    )
    return order_by_metric(report, "total_revenue", "rate_code_desc")


def vendor_performance(star: Star) -> DataFrame:
    """Return trip, revenue and passenger metrics by vendor, including the unknown vendor."""
    report = star.by(VENDOR).select(
        "vendor_name",
        *aliased_columns(
            total_trips="trips",
            total_revenue=REVENUE,
            avg_duration=_MEAN_DURATION,
            avg_distance=_MEAN_DISTANCE,
            revenue_per_trip=_REVENUE_PER_TRIP,
            total_passengers="riders",
            avg_passengers=_MEAN_PASSENGERS,
        ),
    )
    return order_by_metric(report, "total_revenue", "vendor_name")


def _busiest_zones(totals: DataFrame, locations: DataFrame, limit: int) -> DataFrame:
    # Keep unmatched keys as one extra group so the grand total includes them without a second scan.
    joined = totals.join(
        locations, totals[PICKUP_ZONE.key] == locations.location_key, "left"
    )
    flagged = derive_columns(joined, listed="location_key IS NOT NULL")
    zone_totals = roll_up_totals(flagged, "listed", "zone_name", "borough")
    report = derive_columns(
        zone_totals, revenue=REVENUE, pct_total=_SHARE_OF_ROWS
    ).filter("listed")
    columns = ("zone_name", "borough", "trips", "revenue", "pct_total")
    return order_by_metric(
        report.select(*columns), "trips", "zone_name", "borough"
    ).limit(limit)
