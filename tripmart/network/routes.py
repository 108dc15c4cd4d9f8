"""The trips and routes that make up the zone graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.expressions import aliased_columns
from tripmart.operators.star import Star


def zone_trips(star: Star, *columns: str) -> DataFrame:
    """Return unique trips between known zones with ``origin``, ``destination`` and ``columns``."""
    endpoint_cols = (
        "pickup_location_key AS origin",
        "dropoff_location_key AS destination",
    )
    return star.trips(*endpoint_cols, *columns).filter("origin > 0 AND destination > 0")


def route_counts(star: Star) -> DataFrame:
    """Count ``trips`` by ``origin`` and ``destination``."""
    return (
        zone_trips(star)
        .groupBy("origin", "destination")
        .agg(*aliased_columns(trips="count(*)"))
    )
