"""Model tests covering holdout accuracy, data leakage and robustness to edge cases."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_star_schema, make_fact_row
from tests.comparison import collect_sorted_rows
from tripmart.functions.expressions import derive_columns
from tripmart.models.anomalies import unusual_trips
from tripmart.models.demand import forecast_zone_demand
from tripmart.models.quotes import (
    FIRST_PREDICTED_DAY,
    predict_fare,
    predict_trip_duration,
)
from tripmart.models.zone_types import cluster_zone_profiles
from tripmart.operators.star import Star
from tripmart.sources.dataset import Dataset

TARGETS = {predict_trip_duration: "trip_duration_minutes", predict_fare: "fare_amount"}


def read_distinct_trips(data_dir):
    return pd.read_parquet(f"{data_dir}/warehouse_trips.parquet").drop_duplicates(
        "trip_id"
    )


def perturb_columns_from_date(star, start_date_key, *columns):
    """Return the star schema with ``columns`` set to a constant from ``start_date_key`` onward."""
    overrides = {
        name: f"if(pickup_date_key >= {start_date_key}, 3, {name})" for name in columns
    }
    return Star(derive_columns(star.fact, **overrides), star.dimension)


@pytest.mark.parametrize("predict", TARGETS)
def test_predictions_outperform_median_baseline(spark, typical_data, predict):
    train_pdf = read_distinct_trips(typical_data).query(
        f"pickup_date_key < {FIRST_PREDICTED_DAY}"
    )
    rows = predict(Dataset(spark, typical_data).star()).collect()
    _, actual, predicted = map(np.array, zip(*rows))
    baseline = train_pdf[TARGETS[predict]].astype(float).median()
    assert np.median(abs(actual - predicted)) < 0.4 * np.median(abs(actual - baseline))


@pytest.mark.parametrize("predict", TARGETS)
def test_every_holdout_trip_gets_one_positive_prediction(spark, any_data, predict):
    holdout_pdf = read_distinct_trips(any_data).query(
        f"pickup_date_key >= {FIRST_PREDICTED_DAY}"
    )
    rows = collect_sorted_rows(predict(Dataset(spark, any_data).star()))
    actual = holdout_pdf[TARGETS[predict]].astype(float)
    assert [row[:2] for row in rows] == sorted(zip(holdout_pdf.trip_id, actual))
    assert all(0 < row[2] < np.inf for row in rows)


@pytest.mark.parametrize("predict", TARGETS)
def test_predicts_without_training_data(spark, predict):
    assert (
        predict(
            make_star_schema(spark, make_fact_row(pickup_date_key=20250101))
        ).first()[2]
        > 0
    )


@pytest.mark.parametrize(
    ("predict", "also_unknown"),
    [(predict_trip_duration, []), (predict_fare, ["trip_distance_miles"])],
)
def test_predictions_have_no_target_leakage(
    spark, hostile_data_dir, predict, also_unknown
):
    star = Dataset(spark, hostile_data_dir).star()
    outcome_columns = [
        *TARGETS.values(),
        "dropoff_time_key",
        "total_amount",
        *also_unknown,
    ]
    original, perturbed = (
        [row[2] for row in collect_sorted_rows(predict(variant))]
        for variant in (
            star,
            perturb_columns_from_date(star, FIRST_PREDICTED_DAY, *outcome_columns),
        )
    )
    assert perturbed == pytest.approx(original, rel=1e-9)


def test_forecast_outperforms_recent_weekday_mean_without_leakage(spark, typical_data):
    star = Dataset(spark, typical_data).star()
    trips_pdf = read_distinct_trips(typical_data)
    counts = (
        trips_pdf.groupby(["pickup_location_key", "pickup_date_key"]).size().to_dict()
    )
    rows = collect_sorted_rows(forecast_zone_demand(star))

    def get_weekday_mean(zone, day):
        return np.mean(
            [counts.get((zone, 20240304 + day.weekday() + 7 * n), 0) for n in range(4)]
        )

    assert [row[:3] for row in rows] == [
        (zone, date(2024, 4, day), counts.get((zone, 20240400 + day), 0))
        for zone in sorted(
            pd.read_parquet(f"{typical_data}/zone_lookup.parquet").location_id
        )
        for day in range(1, 29)
    ]
    squared_error = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
    assert squared_error < sum(
        (actual - get_weekday_mean(zone, day)) ** 2 for zone, day, actual, _ in rows
    )

    perturbed_rows = collect_sorted_rows(
        forecast_zone_demand(
            perturb_columns_from_date(star, 20240401, "pickup_location_key")
        )
    )
    assert [row[3] for row in perturbed_rows] == [row[3] for row in rows]


def test_forecast_is_robust_to_historical_demand_spike(spark):
    steady_trips = [
        make_fact_row(pickup_date_key=20240304 + day) for day in range(28)
    ] * 10
    spike_trips = [make_fact_row(pickup_date_key=20231010)] * 5000
    forecast_df = forecast_zone_demand(
        make_star_schema(spark, *steady_trips, *spike_trips), days=7
    )
    forecasts = [
        row.forecast_trips for row in forecast_df.where("location_key = 1").collect()
    ]
    assert forecasts == pytest.approx([10] * 7, abs=0.5)


def test_forecast_uses_history_from_prior_years(spark):
    recent_trips = [
        make_fact_row(zone, pickup_date_key=20240304 + day)
        for day in range(28)
        for zone in (1, 2)
    ]
    old_trips = [
        make_fact_row(1, pickup_date_key=20210301 + day) for day in range(28)
    ] * 4
    totals = [
        forecast_zone_demand(star)
        .where("location_key = 1")
        .groupBy()
        .sum("forecast_trips")
        .first()
        for star in (
            make_star_schema(spark, *recent_trips),
            make_star_schema(spark, *recent_trips, *old_trips),
        )
    ]
    assert totals[1][0] > 1.1 * totals[0][0]


def test_duration_prediction_extrapolates_from_distance_despite_outliers(spark):
    normal_trips = [
        make_fact_row(miles=miles, trip_duration_minutes=2 * miles)
        for miles in range(2, 60)
    ] * 9
    # Simulate a meter fault: extreme distances with a normal duration.
    outlier_trips = [
        make_fact_row(miles=miles, trip_duration_minutes=10)
        for miles in (300, 9e4, 9e6)
    ]
    star = make_star_schema(
        spark,
        *normal_trips,
        *outlier_trips,
        make_fact_row(miles=300, pickup_date_key=20240701),
    )
    assert predict_trip_duration(star).first().predicted_minutes == pytest.approx(
        600, rel=0.1
    )


def test_forecast_repeats_weekly_pattern_and_is_zero_without_history(spark):
    monday_trips = [
        make_fact_row(pickup_date_key=20240304 + 7 * week) for week in range(4)
    ]
    for star, expected in (
        (make_star_schema(spark, *monday_trips * 3), [3.0]),
        (make_star_schema(spark), []),
    ):
        rows = forecast_zone_demand(star, days=7).collect()
        assert len(rows) == 4 * 7
        assert [
            row.forecast_trips for row in rows if row.forecast_trips != 0
        ] == expected


@pytest.mark.parametrize("min_trips", [5, 50])
def test_every_zone_is_assigned_to_nearest_centroid(spark, any_data, min_trips):
    time_keys = [
        hour * 100 + minute for hour in range(24) for minute in (0, 15, 30, 45)
    ]
    trips_pdf = read_distinct_trips(any_data).query(
        f"pickup_location_key > 0 and pickup_time_key in {time_keys}"
    )
    hourly_counts = {
        zone: np.bincount(keys // 100, minlength=24)
        for zone, keys in trips_pdf.groupby("pickup_location_key").pickup_time_key
        if len(keys) >= min_trips
    }

    rows = collect_sorted_rows(
        cluster_zone_profiles(Dataset(spark, any_data).star(), min_trips=min_trips)
    )

    assert [row[:3] for row in rows] == [
        (zone, counts.sum(), counts.argmax()) for zone, counts in hourly_counts.items()
    ]
    profiles = np.array([counts / counts.sum() for counts in hourly_counts.values()])
    labels = np.array([row[3] for row in rows])
    clusters = range(min(4, len(set(map(tuple, profiles)))))
    assert set(labels) == set(clusters)
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    for profile, (*_, label, distance) in zip(profiles, rows):
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert distance == pytest.approx(distances[label]) == distances.min()


def test_equal_profiles_share_a_cluster(spark):
    night_trip = make_fact_row(3, pickup_time_key=0)
    star = make_star_schema(
        spark, *[make_fact_row(1)] * 50, *[make_fact_row(2)] * 70, *[night_trip] * 50
    )
    assert [row[3:] for row in collect_sorted_rows(cluster_zone_profiles(star))] == [
        (0, 0),
        (0, 0),
        (1, 0),
    ]


def test_flags_only_injected_anomalies(spark):
    rng = random.Random(3)

    def make_random_trip(destination, **overrides):
        miles = destination * rng.uniform(0.85, 1.15)
        minutes = round(5 * miles * rng.uniform(0.8, 1.2))
        readings = {
            "miles": miles,
            "fare": 3 + 2.5 * miles,
            "trip_duration_minutes": minutes,
        }
        return make_fact_row(1, destination, **readings | overrides)

    # Synthetic meter faults, keyed by the expected anomaly reason.
    faults = {
        "distance_too_long": {"miles": 4000},
        "distance_too_short": {"miles": 0},
        "meter_left_running": {"trip_duration_minutes": 1300},
        "too_fast": {"trip_duration_minutes": 2},
        "overcharge": {"fare": 50},
        "undercharge": {"fare": 0},
    }
    anomalous_trips = [
        make_random_trip(4, trip_id=reason, **fault) for reason, fault in faults.items()
    ]
    normal_trips = [make_random_trip(rng.randrange(2, 20)) for _ in range(3000)] + [
        make_random_trip(25)
    ]

    flagged_df = unusual_trips(
        make_star_schema(spark, *normal_trips, *anomalous_trips, *anomalous_trips)
    )

    assert collect_sorted_rows(flagged_df.select("trip_id", "reason")) == [
        (name, name) for name in sorted(faults)
    ]


def test_flags_proportionally_inflated_fare_and_distance(spark, typical_data):
    dataset = Dataset(spark, typical_data)
    route_keys = ["pickup_location_key", "dropoff_location_key", "rate_code_key"]
    interzone_df = (
        dataset.fact().where(f"{route_keys[0]} <> {route_keys[1]}").distinct()
    )
    busiest_route_df = (
        interzone_df.groupBy(route_keys)
        .count()
        .orderBy("count", ascending=False)
        .limit(1)
    )
    # Simulate fraud by copying trips on the busiest route and doubling their fare and distance.
    inflated_df = derive_columns(
        interzone_df.join(busiest_route_df, route_keys, "left_semi")
        .orderBy("trip_id")
        .limit(20),
        trip_id="concat('fast ', trip_id)",
        fare_amount="2 * fare_amount",
        trip_distance_miles="2 * trip_distance_miles",
    )
    flagged_df = unusual_trips(
        Star.of(dataset.fact().unionByName(inflated_df), dataset.zones())
    )
    assert flagged_df.where("trip_id LIKE 'fast %'").count() >= 18


def test_normal_rush_hour_duration_is_flagged_at_night(spark):
    rng = random.Random(4)

    def make_trip(time_key, minutes, **overrides):
        return make_fact_row(
            pickup_time_key=time_key, trip_duration_minutes=minutes, **overrides
        )

    normal_trips = [
        make_trip(time_key, round(minutes * rng.uniform(0.85, 1.15)))
        for time_key, minutes in ((830, 24), (300, 12)) * 500
    ]
    flagged_df = unusual_trips(
        make_star_schema(spark, *normal_trips, make_trip(300, 24, trip_id="night"))
    )
    assert collect_sorted_rows(flagged_df.select("trip_id")) == [("night",)]


def test_anomalies_are_rare_and_include_extreme_outliers(spark, typical_data):
    trips_pdf = read_distinct_trips(typical_data)
    outliers_pdf = trips_pdf[
        (trips_pdf.trip_distance_miles > 1000)
        | (trips_pdf.trip_duration_minutes > 1000)
    ]
    flagged_ids = {
        row.trip_id
        for row in unusual_trips(Dataset(spark, typical_data).star()).collect()
    }
    assert set(outliers_pdf.trip_id) <= flagged_ids
    assert len(flagged_ids) < 0.01 * len(trips_pdf)


def test_anomalies_have_finite_scores(spark, any_data):
    flagged_rows = unusual_trips(Dataset(spark, any_data).star()).collect()
    assert len({row.trip_id for row in flagged_rows}) == len(flagged_rows)
    assert all(row.reason and 6 <= row.score < np.inf for row in flagged_rows)
