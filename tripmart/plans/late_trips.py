"""Load late-arriving trips, which monthly loads drop because they appear in a later file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import InvalidInputError
from tripmart.functions.expressions import (
    derive_columns,
    inline_table,
    literal,
    aliased_columns,
    is_in,
)
from tripmart.functions.numbers import exact_sum
from tripmart.functions.times import month_key
from tripmart.operators.cleaning import IS_VALID, RULES, build_fact_wide
from tripmart.operators.combining import MAX_BROADCAST_IDS, materialize_lookup
from tripmart.operators.months import (
    repartition_by_month,
    monthly_counts,
    collect_monthly_aggregates,
)
from tripmart.plans.dimensions import infer_locations
from tripmart.quality.delivery_checks import content_hash
from tripmart.schemas import PICKUP, TRIP_COLUMNS
from tripmart.session import checkpoint
from tripmart.sources.records import union_raw_deliveries, conform, detect_layout
from tripmart.warehouse import Warehouse

# Salting spreads the duplicates of a late record over this many buckets to limit join skew.
_SALT_BUCKETS = 1024


def load_late_trips(warehouse: Warehouse, deliveries: Sequence[DataFrame]) -> DataFrame:
    """Append late-arriving records to their pickup month, skipping resent duplicates.

    A record is *late* if its pickup falls in an earlier delivered month and it is otherwise valid.
    It is *resent* if an identical record arrived in an earlier file, from the pickup month onward.
    Existing rows are never modified, and existing trips are not inserted again. The target months
    must already be loaded; otherwise, later loads would find rows there and skip those months.
    Returns a summary for each month.
    """
    tagged_dfs = [
        derive_columns(df, file_layout=literal(detect_layout(df))) for df in deliveries
    ]
    records = derive_columns(
        union_raw_deliveries(tagged_dfs, keep=["file_layout"]),
        pickup_month=month_key(PICKUP),
    )
    months = collect_monthly_aggregates(
        records, "source_month", on_time=f"count_if({IS_VALID})"
    )
    counts_before = monthly_counts(warehouse.fact.read(months), "pickup_month")
    if missing_months := sorted(
        month for month in months.keys() - counts_before.keys() if months[month].on_time
    ):
        raise InvalidInputError(f"load months {missing_months} before their late trips")

    late_records = checkpoint(
        _late_records(records.filter(is_in("pickup_month", months)))
    )
    _append_new_trips(warehouse, late_records.filter("NOT resent"))

    late_counts = late_records.groupBy("pickup_month").agg(
        *aliased_columns(
            late_records="count(*)",
            resent_records="count_if(resent)",
            added_rows="count_if(NOT resent)",
        )
    )
    totals_after = (
        warehouse.fact.read(months)
        .groupBy("pickup_month")
        .agg(
            *aliased_columns(
                rows_after="count(*)", fare_after=f"double({exact_sum('fare_amount')})"
            )
        )
    )
    rows = [(month, counts_before.get(month, 0)) for month in months]
    summary = inline_table(
        warehouse.spark, "pickup_month int, rows_before bigint", rows
    )
    joined = summary.join(late_counts, "pickup_month", "left").join(
        totals_after, "pickup_month", "left"
    )
    return joined.fillna(0).orderBy("pickup_month")


def _late_records(records: DataFrame) -> DataFrame:
    """Return late records with a ``resent`` flag, shuffling only rows that share their hashes."""
    validity_filter = " AND ".join(
        rule for reason, rule in RULES.items() if reason != "wrong_month"
    )
    valid_records = records.filter(
        f"{validity_filter} AND pickup_month <= source_month"
    ).select("*", content_hash(), F.struct(*TRIP_COLUMNS).alias("record"))
    late_records = checkpoint(valid_records.filter("pickup_month < source_month"))
    hash_matches = valid_records.join(
        materialize_lookup(late_records.select("digest").distinct()),
        "digest",
        "left_semi",
    )

    salt_expr = f"pmod(xxhash64(source_file, source_row), {_SALT_BUCKETS})"
    first_arrivals = hash_matches.groupBy("digest", "record").agg(
        *aliased_columns(
            first_month="min(source_month)", lanes=f"collect_set({salt_expr})"
        )
    )
    salted_arrivals = first_arrivals.selectExpr(
        "digest", "record", "first_month", "explode(lanes) AS lane"
    )
    matched = derive_columns(late_records, lane=salt_expr).join(
        salted_arrivals, ["digest", "lane", "record"]
    )
    return derive_columns(matched, resent="first_month < source_month").drop("record")


def _append_new_trips(warehouse: Warehouse, late_records: DataFrame) -> None:
    conformed = conform(
        derive_columns(late_records, source_month="pickup_month"), keep=["file_layout"]
    )
    trips = checkpoint(build_fact_wide(derive_columns(conformed, layout="file_layout")))

    incoming_ids = materialize_lookup(trips.select("trip_id"), MAX_BROADCAST_IDS)
    existing_ids = warehouse.fact.read(monthly_counts(trips, "pickup_month")).select(
        "trip_id"
    )
    new_trips = checkpoint(
        trips.join(
            existing_ids.join(incoming_ids, "trip_id", "left_semi"),
            "trip_id",
            "left_anti",
        )
    )
    infer_locations(warehouse, new_trips)
    months = monthly_counts(new_trips, "pickup_month")
    warehouse.fact.append(repartition_by_month(new_trips, "pickup_month"), months)
