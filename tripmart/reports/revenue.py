"""Revenue breakdowns for finance.

Fact rows are not deduplicated. Rows whose date is missing from the date dimension are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.expressions import derive_columns, aliased_columns
from tripmart.functions.numbers import to_hundredths
from tripmart.operators.star import (
    PICKUP_DAY,
    PICKUP_ZONE,
    TRIP_TYPE,
    Star,
    roll_up_totals,
)
from tripmart.reports.figures import AVG_FARE, REVENUE

# Amount columns that should sum to a trip's total_amount.
COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)


def revenue_rollup(star: Star) -> DataFrame:
    """Roll up trips and revenue by month, quarter, year and all time, per borough and overall.

    The eight grouping levels are exploded from day and zone aggregates, not from individual trips.
    """
    periods = F.expr("""explode(array(format_string('%04d-%02d', year, month),
                         format_string('%04d-Q%d', year, quarter),
                         format_string('%04d', year),
                         'all'))""")
    with_periods = star.by(PICKUP_DAY, PICKUP_ZONE).withColumn("period", periods)
    exploded = derive_columns(
        with_periods.withColumn("all_boroughs", F.expr("explode(array(false, true))")),
        borough="if(all_boroughs, NULL, pickup_borough)",
    )
    group_keys = ("period", "all_boroughs", "borough")
    metrics = aliased_columns(
        total_trips="records", total_revenue=REVENUE, avg_fare=AVG_FARE
    )
    return roll_up_totals(exploded, *group_keys).select(*group_keys, *metrics)


def revenue_by_component(star: Star) -> DataFrame:
    """Return monthly revenue by trip type, split into components and an unreconciled remainder.

    Rows with a null ``total_amount`` are excluded. Null components are treated as 0.
    """
    amount_columns = [*COMPONENTS, "total_amount"]
    with_total = star.fact.filter("total_amount IS NOT NULL")
    in_cents = derive_columns(
        with_total,
        **{name: f"coalesce({to_hundredths(name)}, 0)" for name in amount_columns},
    )
    trips = derive_columns(
        in_cents, unexplained_amount=" - ".join(["total_amount", *COMPONENTS])
    )
    amount_columns.append("unexplained_amount")

    daily_totals = trips.groupBy(PICKUP_DAY.key, TRIP_TYPE.key).agg(
        *aliased_columns(
            total_trips="count(*)",
            **{name: f"sum({name})" for name in amount_columns},
            mismatched_trips="count_if(unexplained_amount <> 0)",
        )
    )
    enriched = derive_columns(
        daily_totals.join(star.members(PICKUP_DAY), PICKUP_DAY.key).join(
            star.members(TRIP_TYPE), TRIP_TYPE.key, "left"
        ),
        pickup_month="year * 100 + month",
        trip_type_name="coalesce(trip_type_name, 'Unknown')",
    )
    return enriched.groupBy("pickup_month", "trip_type_name").agg(
        *aliased_columns(
            total_trips="sum(total_trips)",
            **{name: f"sum({name}) / 100" for name in amount_columns},
            mismatched_trips="sum(mismatched_trips)",
        )
    )
