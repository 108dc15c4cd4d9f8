"""Column profiling of raw deliveries, to detect type drift and missing values before cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tripmart.functions.expressions import (
    derive_columns,
    quote_identifier,
    literal,
    aliased_columns,
)
from tripmart.operators.combining import union_all
from tripmart.schemas import LINEAGE_COLUMNS
from tripmart.session import checkpoint, session_setting
from tripmart.sources.records import detect_layout

# Each task holds its partition's distinct values in memory, at 10x their stored size or more,
# so scan and shuffle partition sizes are set well below Spark's defaults.
_SCAN_PARTITION_SIZE_CONF = "spark.sql.files.maxPartitionBytes", "16m"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_CELLS_PER_PARTITION = 4_000_000


def profile_columns(deliveries: Iterable[DataFrame]) -> DataFrame:
    """Return each column's type, range, and null, NaN and distinct counts per layout and month.

    Distinct counts are exact: they exclude null and NaN, treat 0 and -0 as equal, and compare
    strings exactly. Partial aggregation prevents skew when one value dominates a column. The
    profile is computed eagerly, and the partition count scales with the input to bound task size.
    """
    deliveries = list(deliveries)
    profiles = union_all(map(_profile_delivery, deliveries))
    spark = profiles.sparkSession
    cell_count = sum(
        delivery.count() * len(delivery.columns) for delivery in deliveries
    )
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        cell_count // _CELLS_PER_PARTITION + 1,
    )
    with (
        session_setting(spark, *_SCAN_PARTITION_SIZE_CONF),
        session_setting(spark, *_ADVISORY_PARTITION_SIZE_CONF),
        session_setting(spark, _SHUFFLE_PARTITIONS_KEY, str(num_partitions)),
    ):
        return checkpoint(profiles)


def _profile_delivery(delivery: DataFrame) -> DataFrame:
    fields = [field for field in delivery.schema if field.name not in LINEAGE_COLUMNS]
    # Unpivot into one value column per data type so values are compared without casting.
    dtypes = dict.fromkeys(field.dataType for field in fields)
    value_columns = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}
    stack_args = []
    for position, field in enumerate(fields):
        stack_args.append(literal(position))
        stack_args += (
            quote_identifier(field.name) if dtype == field.dataType else "NULL"
            for dtype in value_columns
        )
    aliases = ", ".join(["position", *value_columns.values()])
    stack_expr = f"stack({len(fields)}, {', '.join(stack_args)}) AS ({aliases})"
    unpivoted = delivery.selectExpr("source_month", stack_expr)

    numeric_exprs = [
        f"double({name})"
        for dtype, name in value_columns.items()
        if isinstance(dtype, NumericType)
    ]
    value_counts = derive_columns(
        unpivoted.groupBy(unpivoted.columns).count(),
        is_null=" AND ".join(f"{name} IS NULL" for name in value_columns.values()),
        number=f"coalesce({', '.join([*numeric_exprs, 'double(NULL)'])})",
    )
    column_stats = value_counts.groupBy("source_month", "position").agg(
        *aliased_columns(
            records="sum(count)",
            null_count="sum(if(is_null, count, 0))",
            nan_count="sum(if(isnan(number), count, 0))",
            distinct_values="count_if(NOT is_null AND NOT isnan(number))",
            min_number="min(nanvl(number, NULL))",
            max_number="max(nanvl(number, NULL))",
        )
    )
    # Add column names and types after aggregating, since they take more space than the values.
    return column_stats.select(
        *aliased_columns(
            layout=literal(detect_layout(delivery)),
            source_month="source_month",
            column_name=_at_position(field.name for field in fields),
            data_type=_at_position(field.dataType.simpleString() for field in fields),
        ),
        *column_stats.columns[2:],
    )


def _at_position(values: Iterable[str]) -> str:
    return f"get(array({', '.join(map(literal, values))}), position)"
