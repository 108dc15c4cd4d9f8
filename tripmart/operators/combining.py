"""Union, join and deduplication helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import checkpoint

# Broadcast thresholds: about 32 MB of numeric values or trip ids, respectively.
MAX_BROADCAST_CELLS = 4_000_000
MAX_BROADCAST_IDS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def materialize_lookup(
    df: DataFrame, max_cells: int = MAX_BROADCAST_CELLS
) -> DataFrame:
    """Checkpoint a numeric lookup table and broadcast it if it is small enough.

    The optimizer cannot estimate how small a fact table aggregate is, and would shuffle the trips
    for the join. Tables larger than ``max_cells`` fall back to that shuffle join.
    """
    lookup = checkpoint(df)
    return (
        F.broadcast(lookup)
        if lookup.count() * len(lookup.columns) <= max_cells
        else lookup
    )


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return a lookup table of the duplicate values in the string column ``key``."""
    duplicate_ids = df.groupBy(key).count().filter("count > 1").select(key)
    return materialize_lookup(duplicate_ids, MAX_BROADCAST_IDS)


def deduplicate_rows(df: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Deduplicate like ``df.distinct()``, shuffling only the rows that match ``duplicate_ids``."""
    duplicates = df.join(duplicate_ids, duplicate_ids.columns, "left_semi")
    return df.join(duplicate_ids, duplicate_ids.columns, "left_anti").union(
        duplicates.distinct()
    )


def flag_new(
    current: DataFrame, previous: DataFrame, keys: list[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col`` to ``current``: true where the unique ``keys`` are not in ``previous``."""
    existing_keys = previous.select(*keys, F.lit(False).alias(flag_col))
    return current.join(existing_keys, keys, "left").fillna({flag_col: True})
