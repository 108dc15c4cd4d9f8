"""Reports by pickup and dropoff location.

Trips whose zone is missing from the location dimension are excluded. Except in the flow balance,
every fact row counts as a trip, and zone IDs with the same name and borough are grouped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, aliased_columns
from tripmart.operators.star import DROPOFF_ZONE, PICKUP_ZONE, Star, roll_up_totals
from tripmart.reports.figures import (
    AVG_DISTANCE,
    AVG_DURATION,
    AVG_FARE,
    REVENUE,
    order_by_metric,
)
from tripmart.schemas import DIM_LOCATION, DIM_TIME


def top_pickup_zones(star: Star, limit: int = 20) -> DataFrame:
    """Return the top zones by pickup count."""
    known_zones = star.by(PICKUP_ZONE).filter("pickup_location_key > 0")
    report = roll_up_totals(known_zones, "pickup_zone_name", "pickup_borough").select(
        *aliased_columns(
            zone_name="pickup_zone_name",
            borough="pickup_borough",
            total_pickups="records",
            total_revenue=REVENUE,
            avg_trip_distance=AVG_DISTANCE,
            avg_fare=AVG_FARE,
        )
    )
    return order_by_metric(report, "total_pickups", "zone_name", "borough").limit(limit)


def top_dropoff_zones(star: Star, limit: int = 20) -> DataFrame:
    """Return the top zones by dropoff count."""
    known_zones = star.by(DROPOFF_ZONE).filter("dropoff_location_key > 0")
    report = roll_up_totals(known_zones, "dropoff_zone_name", "dropoff_borough").select(
        *aliased_columns(
            zone_name="dropoff_zone_name",
            borough="dropoff_borough",
            total_dropoffs="records",
            total_revenue=REVENUE,
        )
    )
    return order_by_metric(report, "total_dropoffs", "zone_name", "borough").limit(
        limit
    )


def popular_routes(star: Star, min_trips: int = 100, limit: int = 30) -> DataFrame:
    """Return the top routes by trip count among those with at least ``min_trips`` trips."""
    route_columns = {
        "pickup_zone": "pickup_zone_name",
        "dropoff_zone": "dropoff_zone_name",
        "pickup_borough": "pickup_borough",
        "dropoff_borough": "dropoff_borough",
    }
    routes = star.by(PICKUP_ZONE, DROPOFF_ZONE)
    known_routes = routes.filter("pickup_location_key > 0 AND dropoff_location_key > 0")
    report = roll_up_totals(known_routes, *route_columns.values()).select(
        *aliased_columns(
            **route_columns,
            trip_count="records",
            avg_distance=AVG_DISTANCE,
            avg_fare=AVG_FARE,
            avg_duration=AVG_DURATION,
        )
    )
    return order_by_metric(
        report.filter(report.trip_count >= min_trips), "trip_count", *route_columns
    ).limit(limit)


def airport_trips(star: Star) -> DataFrame:
    """Summarize airport and non-airport trips. Airport-to-airport counts as 'From Airport'."""
    routes = derive_columns(
        star.by(PICKUP_ZONE, DROPOFF_ZONE),
        trip_type="""CASE WHEN pickup_is_airport THEN 'From Airport'
                          WHEN dropoff_is_airport THEN 'To Airport'
                          ELSE 'Non-Airport' END""",
    )
    metrics = aliased_columns(
        total_trips="records",
        avg_fare=AVG_FARE,
        avg_distance=AVG_DISTANCE,
        avg_duration=AVG_DURATION,
    )
    report = roll_up_totals(routes, "trip_type").select("trip_type", *metrics)
    return order_by_metric(report, "total_trips", "trip_type")


def zone_flow_balance(star: Star) -> DataFrame:
    """Compare arrivals and departures by zone and time of day to show cab surpluses and shortages.

    Trips are deduplicated. A pickup or dropoff is counted even if the other endpoint is unknown.
    """
    trips = star.trips(
        PICKUP_ZONE.key, "pickup_time_key", DROPOFF_ZONE.key, "dropoff_time_key"
    )
    events = trips.selectExpr("""stack(2, pickup_location_key, pickup_time_key, 1, 0,
                    dropoff_location_key, dropoff_time_key, 0, 1)
           AS (location_key, time_key, departures, arrivals)""")
    agg_exprs = aliased_columns(departures="sum(departures)", arrivals="sum(arrivals)")
    zone_flows = (
        events.groupBy("location_key", "time_key")
        .agg(*agg_exprs)
        .join(star.dimension(DIM_TIME), "time_key")
        .join(star.dimension(DIM_LOCATION), "location_key")
        .groupBy("location_key", "zone_name", "time_of_day")
        .agg(*agg_exprs)
    )
    return derive_columns(zone_flows, net_arrivals="arrivals - departures")
