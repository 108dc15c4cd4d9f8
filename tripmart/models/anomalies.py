"""Detect anomalies in loaded trips that suggest a meter fault or overcharging."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, literal, aliased_columns
from tripmart.models.factors import Factor, FactorModel
from tripmart.models.quotes import (
    BOOKING_COLUMNS,
    ROUTE_KEYS,
    fit_duration,
    with_booking_features,
    with_distance_features,
)
from tripmart.operators.combining import materialize_lookup
from tripmart.operators.ranking import lower_medians
from tripmart.operators.star import Star
from tripmart.session import run_in_parallel, materialize_as_parquet

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_TO_SIGMA = 1.4826
# Standard deviation floor, so a few percent off is not flagged in uniform groups (e.g. flat fares).
_MIN_SPREAD = 0.1
# Trip count at which the route and citywide standard deviations get equal weight.
_SPREAD_PRIOR_TRIPS = 20

_PEER_GROUP_KEYS = [*ROUTE_KEYS, "tariff"]
_METERED_COLUMNS = ("trip_distance_miles", "trip_duration_minutes", "fare_amount")
_METER_FACTORS = (
    Factor(("rate_code_key", "distance_band"), prior_trips=0.1),
    Factor(("rate_code_key", "hour", "is_weekend"), prior_trips=20),
)


class _MetricSpec(NamedTuple):
    """A metric column, its expected-value column, and reason codes for high and low outliers."""

    column: str
    usual: str
    too_high: str
    too_low: str
    # Whether the expected value is estimated per route, and so is less certain on rare routes.
    by_route: bool = False
    # Multiplier for positive deviations, for metrics where the rider pays for the excess.
    excess_weight: float = 1.0

    @property
    def deviation(self) -> str:
        return f"ln(greatest(double({self.column}), 0.01D) / greatest({self.usual}, 0.01D))"


# In order of precedence, since a wrong distance makes duration and fare look wrong too.
_METRIC_SPECS = (
    _MetricSpec(
        "trip_distance_miles",
        "usual_miles",
        "distance_too_long",
        "distance_too_short",
        True,
    ),
    _MetricSpec(
        "trip_duration_minutes", "usual_minutes", "meter_left_running", "too_fast"
    ),
    _MetricSpec("fare_amount", "usual_fare", "overcharge", "undercharge"),
    _MetricSpec(
        "fare_amount", "route_fare", "dear_for_route", "cheap_for_route", True, 1.9
    ),
    _MetricSpec(
        "trip_duration_minutes",
        "route_minutes",
        "slow_for_route",
        "too_fast",
        True,
        1.7,
    ),
)


def unusual_trips(star: Star, threshold: float = 6.0) -> DataFrame:
    """Return trips with a metric more than ``threshold`` robust standard deviations from expected.

    Distance is compared with the route's expected distance. Duration and fare are each compared
    with two predictions for that hour, one from the reported distance and one from the route's, so
    an inflated distance cannot mask an overcharge. Exceeding the route's duration or fare is
    weighted almost double. Deviations are log ratios, so long and short trips are comparable. Each
    row includes the expected values, a ``reason`` and the trip's highest ``score``.
    """
    trips = _with_expected_values(star)
    z_scores_sql = ", ".join(
        f"{metric.deviation} * if({metric.deviation} > 0, {metric.excess_weight}, 1)"
        f" / {_robust_stddev(index, metric)}"
        for index, metric in enumerate(_METRIC_SPECS)
    )
    scored_df = derive_columns(
        _with_median_deviations(trips), scores=f"array({z_scores_sql})"
    )
    max_score_df = derive_columns(
        scored_df, score="greatest(array_max(scores), -array_min(scores))"
    )
    reason_clauses = " ".join(
        f"WHEN scores[{index}] > {threshold} THEN '{metric.too_high}' "
        f"WHEN scores[{index}] < {-threshold} THEN '{metric.too_low}'"
        for index, metric in enumerate(_METRIC_SPECS)
    )
    return max_score_df.filter(max_score_df.score > threshold).select(
        "trip_id",
        *BOOKING_COLUMNS,
        *_METERED_COLUMNS,
        *aliased_columns(
            **{metric.usual: f"round({metric.usual}, 2)" for metric in _METRIC_SPECS},
            reason=f"CASE {reason_clauses} END",
            score="round(score, 1)",
        ),
    )


def _with_expected_values(star: Star) -> DataFrame:
    source_df = materialize_as_parquet(star.trips(*BOOKING_COLUMNS, *_METERED_COLUMNS))
    trips = with_distance_features(with_booking_features(source_df))
    expected_distance_df, duration_model, fare_model = run_in_parallel(
        trips.sparkSession,
        [
            lambda: _with_expected_distance(trips),
            lambda: fit_duration(trips),
            lambda: FactorModel.fit(
                trips, "fare_amount", _METER_FACTORS, trend="log_miles"
            ),
        ],
    )
    metered_predictions_df = fare_model.predict(
        duration_model.predict(expected_distance_df, "usual_minutes"), "usual_fare"
    )
    route_features_df = with_distance_features(metered_predictions_df, "usual_miles")
    predictions_df = fare_model.predict(
        duration_model.predict(route_features_df, "route_minutes"), "route_fare"
    )
    tariff = "if(rate_code_key BETWEEN 1 AND 6, rate_code_key, 0)"
    return materialize_as_parquet(derive_columns(predictions_df, tariff=tariff))


def _with_expected_distance(trips: DataFrame) -> DataFrame:
    """Add the route's median distance, shrunk towards the city's, and its uncertainty (``doubt``).

    With one trip, both medians get equal weight. More trips reduce the shrinkage and uncertainty.
    """
    quartiles = trips.selectExpr(
        "percentile_approx(log_miles, array(0.25, 0.5, 0.75))"
    ).first()[0]
    q1, city_median, q3 = quartiles or (0.0, 0.0, 0.0)
    city_stddev = literal(_MAD_TO_SIGMA * (q3 - q1) / 2)

    medians_df = with_distance_features(
        lower_medians(trips, ROUTE_KEYS, "trip_distance_miles"), "median"
    )
    city_weight = "(1 / (1 + pow(observations, 2)))"
    routes_df = medians_df.select(
        *ROUTE_KEYS,
        *aliased_columns(
            usual_miles=f"exp(log_miles + {city_weight} * ({literal(city_median)} - log_miles)) - 0.1D",
            doubt=f"{city_stddev} / (1 + observations)",
        ),
    )
    return trips.join(materialize_lookup(routes_df), list(ROUTE_KEYS))


def _with_median_deviations(trips: DataFrame) -> DataFrame:
    """Add each metric's median absolute deviation for the trip's tariff, by route and citywide."""
    stack_args = ", ".join(
        f"{index}, rint(100 * abs({metric.deviation})) / 100"
        for index, metric in enumerate(_METRIC_SPECS)
    )
    deviations_df = trips.selectExpr(
        *_PEER_GROUP_KEYS,
        f"stack({len(_METRIC_SPECS)}, {stack_args}) AS (reading, size)",
    )

    def compute_mads(keys: list[str], prefix: str) -> DataFrame:
        aggregations = {
            f"{prefix}_{index}": f"max(median) FILTER (WHERE reading = {index})"
            for index in range(len(_METRIC_SPECS))
        }
        aggregations[f"{prefix}_trips"] = "max(observations)"
        medians_df = lower_medians(deviations_df, [*keys, "reading"], "size")
        return materialize_lookup(
            medians_df.groupBy(keys).agg(*aliased_columns(**aggregations))
        )

    route_mads_df, city_mads_df = run_in_parallel(
        trips.sparkSession,
        [
            lambda: compute_mads(_PEER_GROUP_KEYS, "own"),
            lambda: compute_mads(["tariff"], "city"),
        ],
    )
    return trips.join(route_mads_df, _PEER_GROUP_KEYS).join(city_mads_df, "tariff")


def _robust_stddev(number: int, metric: _MetricSpec) -> str:
    """Return SQL for the metric's robust standard deviation within a trip's peer group.

    Uses a weighted geometric mean of the route and citywide estimates, so a single extreme trip
    cannot mask itself by inflating its route's estimate.
    """
    route_weight = f"(own_trips / (own_trips + {_SPREAD_PRIOR_TRIPS}))"
    route_stddev, city_stddev = (
        f"greatest({_MAD_TO_SIGMA} * {prefix}_{number}, {_MIN_SPREAD})"
        for prefix in ("own", "city")
    )
    stddev = f"(pow({route_stddev}, {route_weight}) * pow({city_stddev}, 1 - {route_weight}))"
    return f"hypot({stddev}, doubt)" if metric.by_route else stddev
