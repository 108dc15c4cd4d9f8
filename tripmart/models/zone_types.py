"""K-means clustering of zones by their hourly pickup distribution."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, literal, aliased_columns
from tripmart.operators.star import PICKUP_TIME, Star
from tripmart.session import checkpoint

Profile = list[float]

_HOURS = range(24)


def cluster_zone_profiles(
    star: Star, num_clusters: int = 4, min_trips: int = 50
) -> DataFrame:
    """Cluster zones with at least ``min_trips`` trips by their 24 hourly pickup shares.

    Assignment and update steps alternate until convergence, so every zone is nearest to its own
    centroid. Clusters are never empty; fewer than ``num_clusters`` are returned only if there are
    fewer distinct profiles. Only the centroids are collected to the driver.
    """
    zones = checkpoint(zone_profiles(star).filter(f"trips >= {min_trips}"))
    centroids: list[Profile] = []
    while True:
        while len(centroids) < num_clusters and (seed := _next_seed(zones, centroids)):
            centroids.append(seed)
        means = _cluster_means(_assign_clusters(zones, centroids))
        if (
            len(means) == len(centroids)
            and sum(map(math.dist, means, centroids)) < 1e-12
        ):
            return _assign_clusters(zones, centroids).drop("profile")
        centroids = means


def zone_profiles(star: Star) -> DataFrame:
    """Return the trip count, peak hour and hourly share ``profile`` of each known pickup zone."""
    trips = star.trips("pickup_location_key", PICKUP_TIME.key).filter(
        "pickup_location_key > 0"
    )
    slot_counts = trips.groupBy("pickup_location_key", PICKUP_TIME.key).agg(
        *aliased_columns(pickups="count(*)")
    )
    hourly_sums = ", ".join(f"sum(if(hour = {hour}, pickups, 0))" for hour in _HOURS)
    zones = (
        slot_counts.join(star.members(PICKUP_TIME), PICKUP_TIME.key)
        .groupBy("pickup_location_key")
        .agg(*aliased_columns(trips="sum(pickups)", hourly=f"array({hourly_sums})"))
    )
    return derive_columns(
        zones,
        peak_hour="int(array_position(hourly, array_max(hourly)) - 1)",
        profile="transform(hourly, pickups -> pickups / trips)",
    ).drop("hourly")


def _assign_clusters(zones: DataFrame, centroids: list[Profile]) -> DataFrame:
    centroids_sql = ", ".join(
        f"array({', '.join(map(literal, centroid))})" for centroid in centroids
    )
    distances = f"""transform(
        CAST(array({centroids_sql}) AS ARRAY<ARRAY<DOUBLE>>),
        centre -> sqrt(aggregate(zip_with(profile, centre, (a, b) -> a - b),
                                 0D, (total, gap) -> total + gap * gap)))"""
    return derive_columns(
        derive_columns(zones, distances=distances),
        cluster_id="int(array_position(distances, array_min(distances)) - 1)",
        centre_distance="array_min(distances)",
    ).drop("distances")


def _next_seed(zones: DataFrame, centroids: list[Profile]) -> Profile | None:
    """Pick the profile farthest from its centroid, weighted towards busy (less noisy) zones."""
    assignments = _assign_clusters(zones, centroids)
    scored = derive_columns(
        assignments, misfit="coalesce(centre_distance, 1) * ln(1 + trips)"
    )
    farthest = (
        scored.filter("misfit > 0")
        .orderBy(scored.misfit.desc(), "pickup_location_key")
        .first()
    )
    return farthest.profile if farthest else None


def _cluster_means(assignments: DataFrame) -> list[Profile]:
    mean_expr = f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    means = assignments.groupBy("cluster_id").agg(*aliased_columns(mean=mean_expr))
    return [row.mean for row in sorted(means.collect())]
