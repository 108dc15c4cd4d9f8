"""Zone centrality in the trip graph (PageRank; Page et al., 1999)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from tripmart.functions.expressions import literal, aliased_columns
from tripmart.network.routes import route_counts
from tripmart.operators.combining import materialize_lookup
from tripmart.operators.star import Star
from tripmart.session import checkpoint

# Power iteration steps between checkpoints. Column ``x<i>`` holds the visits after step i.
_STEPS = 8


def zone_flow_rank(
    star: Star, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each zone's PageRank with its outbound and inbound trip counts.

    With probability ``damping`` the random walk follows a trip out of its current zone. Otherwise,
    and from zones with no outbound trips, it teleports to a random zone. The L1 error of the ranks
    stays below ``tolerance``.
    """
    if not 0 < damping < 1 or tolerance * (1 - damping) < 1e-14:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance above rounding error"
        )
    routes = checkpoint(route_counts(star))
    endpoints = routes.selectExpr(
        "stack(2, origin, trips, 0L, destination, 0L, trips) AS (origin, trips_out, trips_in)"
    )
    zones = endpoints.groupBy("origin").agg(
        *aliased_columns(trips_out="sum(trips_out)", trips_in="sum(trips_in)")
    )

    # A zero-weight self-loop on each zone carries its previous values through each step.
    transitions = routes.join(zones, "origin").selectExpr(
        "origin", "destination", "trips / trips_out"
    )
    self_loops = zones.selectExpr("origin", "origin AS destination", "0D AS share")
    links = materialize_lookup(self_loops.union(transitions))

    ranks = _iterate_until_converged(
        zones.selectExpr("origin", "1D AS x0"), links, damping, tolerance
    )
    return zones.join(ranks, "origin").withColumnRenamed("origin", "location_key")


def _iterate_until_converged(
    visits: DataFrame, links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate until the visits converge, then normalize them to sum to 1 as ``flow_rank``.

    Teleports are uniform, so those from dangling nodes only affect the scale and can be omitted.
    """
    deltas = [f"(x{step + 1} - x{step})" for step in range(_STEPS)]
    products = [
        f"sum({deltas[i]} * {deltas[j]})" for i, j in zip(*np.triu_indices(_STEPS))
    ]
    agg_exprs = aliased_columns(
        total=f"coalesce(sum(x{_STEPS}), 0)",
        change=f"coalesce(sum(abs{deltas[-1]}), 0)",
        products=f"array({', '.join(products)})",
    )
    prev_change, use_extrapolation = math.inf, True
    while True:
        for step in range(_STEPS):
            visits = _propagate_visits(visits, links, damping, step)
        visits = checkpoint(visits)
        stats = visits.agg(*agg_exprs).first()
        # Each step shrinks the error by the damping factor; normalization can at most double it.
        if 2 * stats.change * damping / (1 - damping) <= tolerance * stats.total:
            return visits.selectExpr(
                "origin", f"x{_STEPS} / {literal(stats.total)} AS flow_rank"
            )

        # Disable extrapolation once it falls behind power iteration's guaranteed convergence rate.
        use_extrapolation &= stats.change <= damping**_STEPS * prev_change
        prev_change = stats.change
        restart_expr = (
            _extrapolate_visits(stats.products) if use_extrapolation else f"x{_STEPS}"
        )
        visits = visits.selectExpr("origin", f"{restart_expr} AS x0")


def _propagate_visits(
    visits: DataFrame, links: DataFrame, damping: float, step: int
) -> DataFrame:
    agg_exprs = {
        f"x{i}": f"sum(x{i}) FILTER (WHERE share = 0)" for i in range(step + 1)
    }
    agg_exprs[f"x{step + 1}"] = (
        f"{literal(1 - damping)} + {literal(damping)} * sum(x{step} * share)"
    )
    return (
        visits.join(links, "origin")
        .groupBy(*aliased_columns(origin="destination"))
        .agg(*aliased_columns(**agg_exprs))
    )


def _extrapolate_visits(products: list[float]) -> str:
    """Build SQL for the weighted sum of recent iterates that minimizes their combined delta.

    ``products`` holds the inner products of the deltas. This is reduced rank extrapolation
    (Sidi, 2008), which saves more than half of the shuffles.
    """
    upper = np.zeros((_STEPS, _STEPS))
    upper[np.triu_indices(_STEPS)] = products
    gram = (upper + np.triu(upper, 1).T) / upper.trace()
    weights = np.linalg.solve(gram + 1e-15 * np.eye(_STEPS), np.ones(_STEPS))
    coeffs = (weights / weights.sum()).tolist()
    return " + ".join(
        f"{literal(weight)} * x{step}" for step, weight in enumerate(coeffs, start=1)
    )
