"""Shared report metrics, defined as SQL expressions over aggregated fact measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import percentage, ratio

REVENUE = "double(fare)"
AVG_FARE = ratio("fare", "records")
AVG_DISTANCE = ratio("miles", "records")
AVG_DURATION = ratio("minutes", "records")
AVG_PASSENGERS = ratio("riders", "records")

# This unpartitioned window runs after aggregation, so it only covers the report's few rows.
SHARE_OF_REPORT = percentage("records", "sum(records) OVER ()")


def order_by_metric(report: DataFrame, metric: str, *tie_breakers: str) -> DataFrame:
    """Sort by ``metric`` descending, then ``tie_breakers`` for determinism. Nulls sort last."""
    return report.orderBy(
        F.desc_nulls_last(metric), *map(F.asc_nulls_last, tie_breakers)
    )
