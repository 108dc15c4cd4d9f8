"""Trip metrics segmented by payment method, vendor, rate code, passenger count and distance.

Every fact row counts as a trip, and averages are not rounded. Percentages are relative to the trips
included in each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, literal, aliased_columns
from tripmart.functions.numbers import ratio
from tripmart.operators.star import (
    MEASURES,
    PAYMENT,
    RATE,
    VENDOR,
    Star,
    roll_up_totals,
)
from tripmart.reports.figures import (
    AVG_DISTANCE,
    AVG_DURATION,
    AVG_FARE,
    AVG_PASSENGERS,
    REVENUE,
    SHARE_OF_REPORT,
    order_by_metric,
)

# Distance band labels mapped to their inclusive lower bounds in miles.
DISTANCE_BANDS = {"< 1 mile": 0, "1-5 miles": 1, "5-10 miles": 5, "10+ miles": 10}

_SHARE_METRICS = {
    "total_trips": "records",
    "percentage": SHARE_OF_REPORT,
    "avg_fare": AVG_FARE,
    "avg_distance": AVG_DISTANCE,
}


def payment_share(star: Star) -> DataFrame:
    """Return revenue and the share of trips by payment method."""
    payment_totals = roll_up_totals(star.by(PAYMENT), "payment_name", "is_electronic")
    metrics = aliased_columns(
        total_trips="records",
        percentage=SHARE_OF_REPORT,
        total_revenue=REVENUE,
        avg_fare=AVG_FARE,
    )
    report = payment_totals.select("payment_name", "is_electronic", *metrics)
    return order_by_metric(report, "total_trips", "payment_name")


def vendor_comparison(star: Star) -> DataFrame:
    """Compare trip metrics across known vendors."""
    metrics = aliased_columns(
        total_trips="records",
        total_revenue=REVENUE,
        avg_fare=AVG_FARE,
        avg_distance=AVG_DISTANCE,
        avg_duration=AVG_DURATION,
        avg_passengers=AVG_PASSENGERS,
    )
    report = star.by(VENDOR).filter("vendor_key > 0").select("vendor_name", *metrics)
    return order_by_metric(report, "total_trips", "vendor_name")


def rate_code_share(star: Star) -> DataFrame:
    """Return the share of trips, average fare and average distance by rate code."""
    report = star.by(RATE).select("rate_code_desc", *aliased_columns(**_SHARE_METRICS))
    return order_by_metric(report, "total_trips", "rate_code_desc")


def passenger_share(star: Star) -> DataFrame:
    """Return the share of trips by passenger count, among trips with a known count."""
    totals = star.totals("passenger_count").filter("passenger_count > 0")
    return totals.select("passenger_count", *aliased_columns(**_SHARE_METRICS)).orderBy(
        "passenger_count"
    )


def distance_band_efficiency(star: Star) -> DataFrame:
    """Return revenue per mile and per minute by distance band, as averages of per-trip ratios."""
    valid_trips = star.fact.filter(
        "trip_distance_miles > 0 AND trip_duration_minutes > 0"
    )
    band_expr = " + ".join(
        f"int(trip_distance_miles >= {min_miles})"
        for min_miles in DISTANCE_BANDS.values()
    )
    agg_exprs = aliased_columns(
        **MEASURES,
        revenue_per_mile=f"avg({ratio('fare_amount', 'trip_distance_miles')})",
        revenue_per_minute=f"avg({ratio('fare_amount', 'trip_duration_minutes')})",
    )
    band_stats = (
        derive_columns(valid_trips, band=band_expr)
        .groupBy("band")
        .agg(*agg_exprs)
        .orderBy("band")
    )
    return band_stats.select(
        *aliased_columns(
            distance_category=f"elt(band, {', '.join(map(literal, DISTANCE_BANDS))})",
            total_trips="records",
            revenue_per_mile="revenue_per_mile",
            revenue_per_minute="revenue_per_minute",
            avg_distance=AVG_DISTANCE,
            avg_duration=AVG_DURATION,
            avg_fare=AVG_FARE,
        )
    )
