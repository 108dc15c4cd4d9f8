"""Zone-to-zone travel times, computed as shortest paths over observed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, aliased_columns
from tripmart.network.routes import zone_trips
from tripmart.operators.combining import materialize_lookup
from tripmart.operators.ranking import lower_medians
from tripmart.operators.star import Star
from tripmart.session import checkpoint

_STEPS_PER_CHECKPOINT = 3


def zone_travel_times(star: Star, min_trips: int = 5) -> DataFrame:
    """Return the shortest travel time for every connected pair of zones.

    A leg is a route with at least ``min_trips`` trips, weighted by their lower median duration.
    Ties between paths are broken by the fewest ``legs``.
    """
    trips = zone_trips(star, "trip_duration_minutes AS minutes")
    valid_trips = trips.filter("origin <> destination AND minutes > 0")
    medians = lower_medians(valid_trips, ["origin", "destination"], "minutes")
    legs = checkpoint(
        medians.filter(f"observations >= {min_trips}").selectExpr(
            "origin AS from_key", "destination AS to_key", "median AS direct_minutes"
        )
    )

    # A shortest path never repeats a leg, so one integer orders paths by minutes, then leg count.
    scale = legs.count() + 1
    weighted_legs = legs.selectExpr(
        "from_key", "to_key", f"bigint(direct_minutes) * {scale} + 1 AS cost"
    )
    paths = _shortest_paths(weighted_legs, scale)
    return paths.join(legs, ["from_key", "to_key"], "left").select(
        "from_key",
        "to_key",
        *aliased_columns(minutes=f"cost div {scale}", legs=f"int(cost % {scale})"),
        "direct_minutes",
    )


def _shortest_paths(legs: DataFrame, scale: int) -> DataFrame:
    """Return the minimum ``cost`` per connected zone pair; ``cost % scale`` is the leg count.

    Each step extends the paths improved by the previous step (Bellman-Ford), and ``paths`` always
    holds every shortest path of up to ``depth`` legs. Longer ones contain shortest paths of exactly
    ``depth`` legs (the frontier), so the search ends when the frontier is empty. A small frontier
    is reused as shortcut edges, so very long paths take few steps at no extra cost per step.
    """
    destinations = legs.select("to_key").distinct()
    paths, depth, stride, edges = legs, 1, 1, None
    while frontier_size := (
        frontier := paths.filter(f"cost % {scale} = {depth}")
    ).count():
        if frontier_size < scale:
            paths = derive_columns(paths, improved="true")
            stride = depth
            edges = _moves(frontier, destinations)
        for _ in range(_STEPS_PER_CHECKPOINT):
            paths = _extend_paths(paths, edges)
        paths = checkpoint(paths)
        depth = depth + _STEPS_PER_CHECKPOINT * stride
    return paths


def _moves(shortcuts: DataFrame, destinations: DataFrame) -> DataFrame:
    """Build the edge lookup: zero-cost self-loops for all paths, shortcuts for improved ones."""
    shortcut_edges = shortcuts.selectExpr(
        "from_key AS to_key",
        "true AS improved",
        "to_key AS next_key",
        "cost AS extra_cost",
    )
    self_loops = destinations.selectExpr(
        "to_key", "explode(array(true, false))", "to_key AS next_key", "0L"
    )
    return materialize_lookup(shortcut_edges.union(self_loops))


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    candidates = paths.join(edges, ["to_key", "improved"]).filter(
        "from_key <> next_key"
    )
    min_costs = candidates.groupBy("from_key", "next_key").agg(
        *aliased_columns(
            best="min(cost + extra_cost)",
            known="min(cost) FILTER (WHERE extra_cost = 0)",
        )
    )
    return min_costs.selectExpr(
        "from_key",
        "next_key AS to_key",
        "best AS cost",
        "best IS DISTINCT FROM known AS improved",
    )
