"""Delivery checks: warehouse and archive reconciliation, duplicates and fare reversals.

Records are duplicates if all trip columns match. As in Spark's grouping, null equals null, NaN
equals NaN and 0 equals -0. Pass raw records or ``union_raw_deliveries`` output, not conformed data.

Records are identified by source file and row number, with files ordered by month and name.
Set ``numbered_on_arrival`` if ``source_row`` is a global sequence across files in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.expressions import derive_columns, aliased_columns
from tripmart.functions.numbers import exact_sum, to_hundredths
from tripmart.operators.cleaning import IS_VALID, filter_valid_trips, with_pickup_month
from tripmart.operators.combining import flag_new, materialize_lookup
from tripmart.operators.months import filter_months, monthly_counts
from tripmart.operators.ranking import BLOCK_BITS, with_ordinal
from tripmart.operators.star import MEASURES
from tripmart.schemas import (
    DROPOFF,
    LINEAGE_COLUMNS,
    PICKUP,
    RAW_TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
)

# Join keys that, together with the absolute fare, match a reversal to its original trip.
_TRIP_KEY_COLUMNS = [PICKUP, DROPOFF, "vendorid", "pulocationid", "dolocationid"]
# Number of low bits in ``position`` reserved for the row number; the high bits hold the file index.
_ROW_BITS = 40


def reconcile_loads(records: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile valid records with fact rows by month to detect missing or duplicate loads."""
    validated = derive_columns(records, load_month="source_month", is_valid=IS_VALID)
    landed_totals = validated.groupBy("load_month").agg(
        *aliased_columns(
            raw_rows="count(*)",
            valid_rows="count_if(is_valid)",
            valid_fare=exact_sum("if(is_valid, fare_amount, 0)"),
        )
    )
    stored_totals = (
        with_pickup_month(fact)
        .groupBy(*aliased_columns(load_month="pickup_month"))
        .agg(
            *aliased_columns(
                stored_rows=MEASURES["records"],
                stored_trips=MEASURES["trips"],
                stored_fare=MEASURES["fare"],
            )
        )
    )
    count_columns = ("raw_rows", "valid_rows", "stored_rows", "stored_trips")
    return landed_totals.join(stored_totals, "load_month", "full").select(
        "load_month",
        *aliased_columns(
            **{name: f"coalesce({name}, 0)" for name in count_columns},
            valid_fare="coalesce(double(valid_fare), 0)",
            stored_fare="coalesce(double(stored_fare), 0)",
            status="""CASE WHEN raw_rows IS NULL THEN 'no_file'
                           WHEN stored_rows IS NULL THEN 'not_loaded'
                           WHEN valid_rows = stored_rows AND valid_fare = stored_fare THEN 'match'
                           ELSE 'differs' END""",
        ),
    )


def compare_file_copies(archive: DataFrame, landed: DataFrame) -> DataFrame:
    """Count matched and unmatched records between each archived copy and the landed file.

    One aggregation counts each record in the landed file and in every copy of its month, so records
    are shuffled once and never joined. Landed months without a copy are not read.
    """
    copy_keys = archive.select("source_month", "archived_at").distinct()
    copy_index_expr = (
        "row_number() OVER (PARTITION BY source_month ORDER BY archived_at)"
    )
    copies = materialize_lookup(derive_columns(copy_keys, copy=copy_index_expr))
    copies_per_month = monthly_counts(copies, "source_month")
    copy_indices = range(max(copies_per_month.values(), default=0) + 1)

    columns = ["source_month", *content_columns(landed)]
    archived_rows = archive.join(copies, copy_keys.columns).select(*columns, "copy")
    landed_rows = filter_months(landed, "source_month", copies_per_month).select(
        *columns, F.lit(0)
    )
    counts = aliased_columns(
        **{f"n{index}": f"count_if(copy = {index})" for index in copy_indices}
    )
    monthly_totals = (
        archived_rows.union(landed_rows)
        .groupBy(columns)
        .agg(*counts)
        .groupBy("source_month")
        .agg(
            F.array(*(F.sum(f"n{index}") for index in copy_indices)).alias("sizes"),
            F.array(
                *(F.sum(F.least("n0", f"n{index}")) for index in copy_indices)
            ).alias("common"),
        )
    )
    return monthly_totals.join(copies, "source_month").select(
        *copy_keys.columns,
        *aliased_columns(
            archived_rows="sizes[copy]",
            landed_rows="sizes[0]",
            common_rows="common[copy]",
            only_archived="sizes[copy] - common[copy]",
            only_landed="sizes[0] - common[copy]",
        ),
    )


def repeated_records(
    records: DataFrame, numbered_on_arrival: bool = False
) -> DataFrame:
    """Return one row per group of duplicate records, within or across files."""
    aggregations = {
        "first_row": "min_by(source_row, position)",
        "last_row": "max_by(source_row, position)",
        "copies": "count(*)",
        "first_month": "min(source_month)",
        "last_month": "max(source_month)",
        "first_file": "min_by(source_file, position)",
        "last_file": "max_by(source_file, position)",
    }
    candidates = _duplicate_candidates(_with_position(records, numbered_on_arrival))
    groups = candidates.groupBy(content_columns(records)).agg(
        *aliased_columns(**aggregations)
    )
    return groups.filter("copies > 1").select(*aggregations)


def fare_reversals(
    records: DataFrame, numbered_on_arrival: bool = False, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Pair each negative-fare record with the trip that it reverses, if there is one.

    Cleaning drops the reversal but keeps the original, so paired fares overstate revenue. Among
    records with the same trip key and absolute fare, the k-th reversal matches the k-th original.
    Grouping by that ordinal gives each pair its own group, even when many records share a key.
    """
    pairs = _reversal_pairs(_with_position(records, numbered_on_arrival), block_bits)
    return pairs.select(
        *aliased_columns(
            reversal_row="reversal.source_row",
            source_month="reversal.source_month",
            original_row="original.source_row",
            reversed_fare="reversed_fare",
            reversal_file="reversal.source_file",
            original_file="original.source_file",
        )
    )


def overstated_revenue(
    records: DataFrame, numbered_on_arrival: bool = False
) -> DataFrame:
    """Calculate how much of each month's loadable fare comes from reversed or duplicate trips.

    A valid record is *reversed* if it has a matching reversal, and otherwise *repeated* if it
    duplicates an earlier valid record. ``net_fare`` excludes both.
    """
    positioned = _with_position(records, numbered_on_arrival)
    originals = (
        _reversal_pairs(positioned, BLOCK_BITS).select("original.position").dropna()
    )
    valid_trips = filter_valid_trips(positioned)
    reversed_rows = materialize_lookup(originals)
    fare_cents = to_hundredths("fare_amount")

    flagged_trips = flag_new(valid_trips, reversed_rows, ["position"], "stands").select(
        "source_month",
        *aliased_columns(
            fare=fare_cents, loaded="1", reversed="int(NOT stands)", repeated="0"
        ),
    )
    duplicate_counts = (
        flag_new(
            _duplicate_candidates(valid_trips), reversed_rows, ["position"], "stands"
        )
        .groupBy("source_month", *TRIP_COLUMNS)
        .agg(
            *aliased_columns(
                repeated="count_if(stands) - int(min_by(stands, position))"
            )
        )
        .select(
            "source_month",
            *aliased_columns(fare=fare_cents, loaded="0", reversed="0"),
            "repeated",
        )
    )
    categories = ("loaded", "reversed", "repeated")
    return (
        flagged_trips.union(duplicate_counts)
        .groupBy("source_month")
        .agg(
            *aliased_columns(
                **{f"{category}_trips": f"sum({category})" for category in categories},
                **{
                    f"{category}_fare": f"sum({category} * fare) / 100"
                    for category in categories
                },
                net_fare="sum((loaded - reversed - repeated) * fare) / 100",
            )
        )
    )


def content_columns(records: DataFrame) -> list[str]:
    """Return the columns used to compare records for equality."""
    return [
        *TRIP_COLUMNS,
        *(name for name in RAW_TIMESTAMP_COLUMNS.values() if name in records.columns),
    ]


def content_hash() -> Column:
    """Hash the trip columns to find duplicate candidates without shuffling full records."""
    return F.xxhash64(*TRIP_COLUMNS).alias("digest")


def _duplicate_candidates(records: DataFrame) -> DataFrame:
    duplicate_hashes = (
        records.groupBy(content_hash()).count().filter("count > 1").select("digest")
    )
    return records.select("*", content_hash()).join(
        materialize_lookup(duplicate_hashes), "digest", "left_semi"
    )


def _with_position(records: DataFrame, numbered_on_arrival: bool) -> DataFrame:
    """Add ``position``, a unique sort key for records across all files."""
    if numbered_on_arrival:
        return derive_columns(records, position="source_row")
    files = records.select("source_month", "source_file").distinct()
    file_indices = derive_columns(
        files, position="row_number() OVER (ORDER BY source_month, source_file)"
    )
    indexed = records.join(materialize_lookup(file_indices), files.columns)
    return derive_columns(
        indexed, position=f"shiftleft(bigint(position), {_ROW_BITS}) + source_row"
    )


def _reversal_pairs(records: DataFrame, block_bits: int) -> DataFrame:
    """Return ``reversed_fare`` with the position and lineage of ``reversal`` and ``original``."""
    join_keys = [*_TRIP_KEY_COLUMNS, "reversed_fare"]
    nonzero_fares = records.filter(
        "fare_amount <> 0 AND NOT isnan(fare_amount)"
    ).select(
        "position",
        F.struct("position", *LINEAGE_COLUMNS).alias("record"),
        *_TRIP_KEY_COLUMNS,
        *aliased_columns(
            reversed_fare="abs(fare_amount)", is_reversal="fare_amount < 0"
        ),
    )
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in _TRIP_KEY_COLUMNS)
    reversals = nonzero_fares.filter("is_reversal")
    candidates = nonzero_fares.join(
        materialize_lookup(reversals.select(join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    ranked = with_ordinal(
        candidates, [*join_keys, "is_reversal"], "position", block_bits
    )
    pairs = ranked.groupBy(*join_keys, "ordinal").agg(
        *aliased_columns(
            reversal="min(record) FILTER (WHERE is_reversal)",
            original="min(record) FILTER (WHERE NOT is_reversal)",
        )
    )
    reversal_pairs = pairs.filter("reversal IS NOT NULL").select(
        "reversed_fare", "reversal", "original"
    )
    null_key_reversals = reversals.filter(f"NOT ({keys_not_null})")
    return reversal_pairs.union(
        null_key_reversals.selectExpr("reversed_fare", "record", "NULL")
    )
