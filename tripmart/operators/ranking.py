"""Exact order statistics that stay parallel on heavily skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import checkpoint

BLOCK_BITS = 18


def with_ordinal(
    df: DataFrame, keys: Sequence[str], order_col: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Add ``ordinal``, a 1-based row number per group, ordered by the unique integer ``order_col``.

    A plain ``row_number`` would send a whole group to one task. Instead, the high bits of
    ``order_col`` split each group into spans, and each span into blocks of ``2**block_bits`` values.
    The ordinal is the row number within the block, plus the block's offset within its span, plus
    the span's offset within the group. With the default ``block_bits``, no window sorts more than
    2**23 rows, regardless of the value distribution. Keys must not be null.
    """
    shifts = {"_span": (block_bits + 64) // 2, "_block": block_bits}
    bucketed = checkpoint(
        df.withColumns({name: F.shiftright(order_col, shifts[name]) for name in shifts})
    )
    span_keys = [*keys, "_span"]
    block_keys = [*keys, "_span", "_block"]
    block_sizes = bucketed.groupBy(block_keys).agg(F.count("*").alias("_size"))
    span_sizes = block_sizes.groupBy(span_keys).agg(F.sum("_size").alias("_size"))
    offsets = _partition_offsets(block_sizes, block_keys, "_in_span").join(
        _partition_offsets(span_sizes, span_keys, "_base"), span_keys
    )
    return (
        bucketed.withColumn(
            "ordinal",
            F.row_number().over(Window.partitionBy(block_keys).orderBy(order_col)),
        )
        .join(offsets, block_keys)
        .withColumn("ordinal", F.expr("_base + _in_span + ordinal"))
        .select(*df.columns, "ordinal")
    )


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the number of ``observations`` and the lower ``median`` of ``value_col`` per group.

    Rows are pre-aggregated by distinct value, so the window sorts a histogram rather than the raw
    rows. This works best for discrete values, such as whole minutes.
    """
    group_window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, value_col).count()
    return (
        histogram.withColumns(
            {
                "reached": F.sum("count").over(group_window.orderBy(value_col)),
                "observations": F.sum("count").over(group_window),
            }
        )
        .filter("2 * reached >= observations")
        .groupBy(*keys, "observations")
        .agg(F.min(value_col).alias("median"))
    )


def _partition_offsets(sizes: DataFrame, keys: list[str], offset_col: str) -> DataFrame:
    """Sum ``_size`` over preceding rows, ordered by the last key and partitioned by the others."""
    *parent_keys, order_col = keys
    running_window = (
        Window.partitionBy(*parent_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sizes.select(
        *keys, (F.sum("_size").over(running_window) - F.col("_size")).alias(offset_col)
    )
