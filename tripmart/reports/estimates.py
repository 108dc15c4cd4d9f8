"""Approximate metrics with documented accuracy that avoid shuffling every trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.expressions import derive_columns, aliased_columns
from tripmart.functions.times import month_from_date_key
from tripmart.operators.star import PICKUP_DAY, Star
from tripmart.warehouse import Table

PERCENTILES = (50, 90, 99)

# Relative rank error is at most 1/1000. 2**14 HyperLogLog registers give a 0.8% standard error.
PERCENTILE_ACCURACY = 1000
SKETCH_BITS = 14


def trip_percentiles(star: Star, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimate fare and duration percentiles per pickup zone, which are robust to outliers.

    Partial aggregation limits skew: only small sketches are shuffled, even for high-volume zones.
    """
    metrics = {"fare": "double(fare_amount)", "minutes": "trip_duration_minutes"}
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    aggregations = {
        name: f"approx_percentile({expr}, array({quantiles}), {accuracy})"
        for name, expr in metrics.items()
    }
    percentile_columns = {
        f"{name}_p{percentile}": f"{name}[{index}]"
        for name in metrics
        for index, percentile in enumerate(PERCENTILES)
    }
    zone_stats = star.fact.groupBy("pickup_location_key").agg(
        *aliased_columns(trips="count(*)", **aggregations)
    )
    return zone_stats.select(
        "pickup_location_key", "trips", *aliased_columns(**percentile_columns)
    )


def store_monthly_sketches(star: Star, table: Table) -> None:
    """Upsert one row of HLL sketches (at most 17 kB) per month, preserving other stored months."""
    valid_date_trips = star.fact.join(
        star.members(PICKUP_DAY), PICKUP_DAY.key, "left_semi"
    )
    route_hash = "xxhash64(pickup_location_key, dropoff_location_key)"
    updates = valid_date_trips.groupBy(
        *aliased_columns(pickup_month=month_from_date_key(PICKUP_DAY.key))
    ).agg(
        *aliased_columns(
            fact_rows="count(*)",
            trip_sketch=f"hll_sketch_agg(xxhash64(trip_id), {SKETCH_BITS})",
            route_sketch=f"hll_sketch_agg({route_hash}, {SKETCH_BITS})",
        )
    )
    combined = derive_columns(updates, is_fresh="true").unionByName(
        derive_columns(table.read(), is_fresh="false")
    )
    latest_exprs = {name: f"max_by({name}, is_fresh)" for name in updates.columns[1:]}
    table.replace(
        combined.groupBy("pickup_month").agg(*aliased_columns(**latest_exprs))
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct trips and routes per month, year and overall."""
    periods = F.expr(
        """explode(array(format_string('%04d-%02d', pickup_month div 100, pickup_month % 100),
                         format_string('%04d', pickup_month div 100),
                         'all'))"""
    )
    aggregations = aliased_columns(
        fact_rows="sum(fact_rows)",
        distinct_trips="hll_sketch_estimate(hll_union_agg(trip_sketch))",
        distinct_routes="hll_sketch_estimate(hll_union_agg(route_sketch))",
    )
    return sketches.withColumn("period", periods).groupBy("period").agg(*aggregations)


def frequent_routes(records: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return routes with at least ``1 / support_denominator`` of the records with both zones known.

    Counts are exact. Route cardinality is low enough that partial aggregation shuffles no more
    data than a frequent-items sketch would.
    """
    known_zone_records = records.filter("pulocationid > 0 AND dolocationid > 0")
    route_counts = known_zone_records.groupBy("pulocationid", "dolocationid").agg(
        *aliased_columns(estimated_records="count(*)")
    )
    total_records = route_counts.agg(F.sum("estimated_records")).scalar()
    return route_counts.filter(
        F.col("estimated_records") * support_denominator >= total_records
    )
