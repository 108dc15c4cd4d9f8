"""Demand and revenue trends over time.

Every fact row counts as a trip, and averages are not rounded. Rows whose date or time key is
missing from the corresponding dimension are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, aliased_columns
from tripmart.functions.numbers import percentage
from tripmart.operators.star import PICKUP_DAY, PICKUP_TIME, Star, roll_up_totals
from tripmart.reports.figures import (
    AVG_DISTANCE,
    AVG_DURATION,
    AVG_FARE,
    REVENUE,
    order_by_metric,
)


def daily_trends(star: Star, year: int = 2024) -> DataFrame:
    """Return daily trip count and revenue for ``year``, omitting days without trips."""
    daily_totals = star.during(year * 100 + 1, year * 100 + 12).by(PICKUP_DAY)
    metrics = aliased_columns(
        total_trips="records",
        daily_revenue=REVENUE,
        avg_fare=AVG_FARE,
        avg_distance=AVG_DISTANCE,
    )
    return daily_totals.select("full_date", "day_name", "is_weekend", *metrics).orderBy(
        "full_date"
    )


def weekend_vs_weekday(star: Star) -> DataFrame:
    """Compare weekdays and weekends by trip count, revenue, average fare and average duration."""
    metrics = aliased_columns(
        day_type="if(is_weekend, 'Weekend', 'Weekday')",
        total_trips="records",
        total_revenue=REVENUE,
        avg_fare=AVG_FARE,
        avg_duration=AVG_DURATION,
    )
    day_type_totals = roll_up_totals(star.by(PICKUP_DAY), "is_weekend")
    return day_type_totals.select("is_weekend", *metrics).orderBy("is_weekend")


def monthly_trends(star: Star) -> DataFrame:
    """Return trip count, revenue, average distance and total passengers by calendar month."""
    metrics = aliased_columns(
        total_trips="records",
        total_revenue=REVENUE,
        avg_distance=AVG_DISTANCE,
        total_passengers="riders",
    )
    monthly_totals = roll_up_totals(star.by(PICKUP_DAY), "year", "month", "month_name")
    return monthly_totals.select("year", "month", "month_name", *metrics).orderBy(
        "year", "month"
    )


def seasonal_trends(star: Star) -> DataFrame:
    """Return trip metrics by season, aggregated across all years."""
    metrics = aliased_columns(
        total_trips="records",
        total_revenue=REVENUE,
        avg_fare=AVG_FARE,
        avg_distance=AVG_DISTANCE,
    )
    seasonal_totals = roll_up_totals(star.by(PICKUP_DAY), "season")
    return order_by_metric(
        seasonal_totals.select("season", *metrics), "total_trips", "season"
    )


def top_revenue_days(star: Star, limit: int = 20) -> DataFrame:
    """Return the top days by revenue, breaking ties by earliest date."""
    metrics = aliased_columns(
        total_trips="records", daily_revenue=REVENUE, avg_fare=AVG_FARE
    )
    report = star.by(PICKUP_DAY).select("full_date", "day_name", *metrics)
    return order_by_metric(report, "daily_revenue", "full_date").limit(limit)


def month_over_month(star: Star) -> DataFrame:
    """Return monthly metrics and the change in trip count from the previous month with trips."""
    monthly_totals = roll_up_totals(star.by(PICKUP_DAY), "year", "month")
    with_previous = derive_columns(
        monthly_totals, earlier="lag(records) OVER (ORDER BY year, month)"
    )
    metrics = aliased_columns(
        trips="records",
        revenue=REVENUE,
        avg_fare=AVG_FARE,
        avg_distance=AVG_DISTANCE,
        trip_change="records - earlier",
        trip_change_pct=percentage("records - earlier", "earlier"),
    )
    return with_previous.select("year", "month", *metrics).orderBy("year", "month")


def rush_hour_analysis(star: Star) -> DataFrame:
    """Return trip count and average fare by time of day and rush-hour flag."""
    totals = roll_up_totals(star.by(PICKUP_TIME), "time_of_day", "is_rush_hour")
    return totals.select(
        "time_of_day",
        "is_rush_hour",
        *aliased_columns(trips="records", avg_fare=AVG_FARE),
    )


def business_hours_analysis(star: Star) -> DataFrame:
    """Compare average duration and distance during and outside business hours."""
    metrics = aliased_columns(avg_duration=AVG_DURATION, avg_distance=AVG_DISTANCE)
    return roll_up_totals(star.by(PICKUP_TIME), "is_business_hours").select(
        "is_business_hours", *metrics
    )
