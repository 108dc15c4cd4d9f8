"""Catchments: connected components of the graph linking each zone to its main destination."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.expressions import aliased_columns
from tripmart.network.routes import route_counts
from tripmart.operators.star import Star
from tripmart.session import checkpoint


def zone_catchments(star: Star) -> DataFrame:
    """Return each zone's main destination, with its catchment's minimum zone key and size."""
    routes = route_counts(star).filter("origin <> destination")
    candidates = routes.selectExpr(
        """stack(2, origin, destination, trips, destination, NULL, 0L)
           AS (location_key, choice, trips)"""
    )
    links = checkpoint(
        candidates.groupBy("location_key").agg(
            *aliased_columns(main_destination="min_by(choice, struct(-trips, choice))")
        )
    )
    zones = links.join(_find_terminal_cycles(links), "location_key")
    catchments = zones.groupBy("loop").agg(
        *aliased_columns(catchment_key="min(location_key)", catchment_size="count(*)")
    )
    return zones.join(catchments, "loop").drop("loop")


def _find_terminal_cycles(links: DataFrame) -> DataFrame:
    """Label each zone with ``loop``, the minimum key of the cycle that its links lead to.

    A zone has at most one outgoing link, so each catchment contains exactly one cycle, treating a
    zone without a link as a self-loop. ``ahead`` is the zone reached after a number of hops, and
    ``lowest`` is the minimum key along that path. Each iteration doubles the hop count (pointer
    jumping), so long paths need few iterations.
    """
    paths = links.selectExpr(
        "location_key",
        "coalesce(main_destination, location_key) AS ahead",
        "location_key AS lowest",
    )
    prev_endpoint_count = None
    while True:
        successors = paths.selectExpr(
            "location_key AS ahead", "ahead AS further", "lowest AS loop"
        )
        doubled_paths = checkpoint(paths.join(successors, "ahead"))
        stats = doubled_paths.agg(
            *aliased_columns(
                ends="count(DISTINCT further)", lowered="count_if(loop < lowest)"
            )
        ).first()
        # The distinct endpoint count shrinks until all endpoints lie on cycles, and minimum keys
        # decrease until each cycle has been fully traversed.
        if stats.ends == prev_endpoint_count and not stats.lowered:
            return doubled_paths.select("location_key", "loop")
        prev_endpoint_count = stats.ends
        paths = doubled_paths.selectExpr(
            "location_key", "further AS ahead", "least(lowest, loop) AS lowest"
        )
