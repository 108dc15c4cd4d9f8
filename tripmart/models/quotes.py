"""Trip duration and fare prediction from features available at pickup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns
from tripmart.functions.times import parse_date_key, hour_from_time_key
from tripmart.models.factors import Factor, FactorModel
from tripmart.operators.star import Star

FIRST_PREDICTED_DAY = 20240601

BOOKING_COLUMNS = (
    "pickup_location_key",
    "dropoff_location_key",
    "rate_code_key",
    "pickup_date_key",
    "pickup_time_key",
)

# Both directions of a route are about equally long, so they share a factor.
ROUTE_KEYS = ("lower_zone", "higher_zone")

DURATION_FACTORS = (
    Factor(("distance_band",), prior_trips=5),
    Factor(("hour", "is_weekend"), prior_trips=5),
    Factor(("pickup_location_key",), prior_trips=10),
)
FARE_FACTORS = (
    Factor(("rate_code_key", "within_zone"), prior_trips=1),
    Factor(ROUTE_KEYS, prior_trips=0.1),
    Factor(("rate_code_key", "hour", "is_weekend"), prior_trips=10),
)


def with_booking_features(trips: DataFrame) -> DataFrame:
    """Add the features derived from :data:`BOOKING_COLUMNS`."""
    return derive_columns(
        trips,
        hour=hour_from_time_key("pickup_time_key"),
        is_weekend=f"coalesce(weekday({parse_date_key('pickup_date_key')}) >= 5, false)",
        lower_zone="least(pickup_location_key, dropoff_location_key)",
        higher_zone="greatest(pickup_location_key, dropoff_location_key)",
        within_zone="pickup_location_key = dropoff_location_key",
    )


def with_distance_features(
    trips: DataFrame, miles: str = "trip_distance_miles"
) -> DataFrame:
    """Add the log distance and its band. A 0.1 mile offset avoids taking the log of zero."""
    log_miles = f"ln(abs(double({miles})) + 0.1D)"
    return derive_columns(
        trips, log_miles=log_miles, distance_band=f"int(rint(4 * {log_miles}))"
    )


def fit_duration(trips: DataFrame) -> FactorModel:
    """Fit a model of trip duration in minutes on distance, hour and pickup zone."""
    return FactorModel.fit(
        trips, "trip_duration_minutes", DURATION_FACTORS, trend="log_miles"
    )


def predict_trip_duration(
    star: Star, first_day: int = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Train on trips before ``first_day`` (yyyyMMdd) and predict minutes for the rest."""
    raw_trips = star.trips(
        *BOOKING_COLUMNS, "trip_distance_miles", "trip_duration_minutes"
    )
    trips = with_distance_features(with_booking_features(raw_trips))
    model = fit_duration(trips.filter(f"pickup_date_key < {first_day}"))
    predictions = model.predict(
        trips.filter(f"pickup_date_key >= {first_day}"), "predicted_minutes"
    )
    return predictions.selectExpr(
        "trip_id", "trip_duration_minutes AS actual_minutes", "predicted_minutes"
    )


def predict_fare(star: Star, first_day: int = FIRST_PREDICTED_DAY) -> DataFrame:
    """Train on trips before ``first_day`` and predict the rest by route, rate code and hour."""
    trips = with_booking_features(star.trips(*BOOKING_COLUMNS, "fare_amount"))
    training_trips = trips.filter(f"pickup_date_key < {first_day}")
    model = FactorModel.fit(training_trips, "fare_amount", FARE_FACTORS)
    predictions = model.predict(
        trips.filter(f"pickup_date_key >= {first_day}"), "predicted_fare"
    )
    return predictions.selectExpr(
        "trip_id", "double(fare_amount) AS actual_fare", "predicted_fare"
    )
