"""Validate raw trip records and conform their layouts to a common schema.

A *delivery* is a DataFrame of raw records that share one physical layout, together with the
lineage columns ``source_row``, ``source_file`` and ``source_month``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tripmart.errors import InvalidInputError
from tripmart.functions.expressions import literal, aliased_columns
from tripmart.functions.numbers import nan_to_null, truncate_to_integer
from tripmart.functions.times import parse_timestamp, to_utc_timestamp_ntz
from tripmart.operators.codes import UNKNOWN_KEY
from tripmart.operators.combining import union_all
from tripmart.operators.months import filter_months, monthly_counts
from tripmart.schemas import (
    CHARGE_DEFAULTS,
    DROPOFF,
    LINEAGE_COLUMNS,
    PICKUP,
    RAW_TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
)

# Source files store codes and counts as doubles when those columns have missing values.
CONFORMED_COLUMNS = TRIP_COLUMNS | dict.fromkeys(
    ("ratecodeid", "passenger_count", "payment_type", "trip_type"), "int"
)

# Optional columns, with the default used for a missing column, null or NaN.
OPTIONAL_COLUMNS = {
    **CHARGE_DEFAULTS,
    "trip_type": UNKNOWN_KEY,
    "store_and_fwd_flag": None,
}
REQUIRED_COLUMNS = [name for name in TRIP_COLUMNS if name not in OPTIONAL_COLUMNS]

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def require_columns(
    delivery: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS
) -> None:
    """Raise if a required column is missing, ignoring case in the delivery's column names."""
    dtypes = _column_types(delivery)
    if missing := [name for name in required if name not in dtypes]:
        raise InvalidInputError(
            f"trip records lack required columns: {', '.join(missing)}"
        )


def detect_layout(delivery: DataFrame) -> str:
    """Return ``legacy`` if pickup timestamps are stored as strings, otherwise ``current``."""
    return "legacy" if _column_types(delivery)[PICKUP] == "string" else "current"


def conform(delivery: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform a delivery to the schema expected downstream, without dropping any rows.

    Columns are matched by name, and unknown ones are dropped unless listed in ``keep``.
    Unparseable timestamp strings become null and set ``bad_timestamp``.
    """
    require_columns(delivery)
    dtypes = _column_types(delivery)
    exprs = {}
    for name, target_type in CONFORMED_COLUMNS.items():
        expr = _cast_sql(name, dtypes.get(name), target_type)
        default = OPTIONAL_COLUMNS.get(name)
        exprs[name] = (
            expr if default is None else f"coalesce({expr}, {literal(default)})"
        )
    bad_timestamp_conditions = [
        f"(coalesce({name}, '') <> '' AND {exprs[name]} IS NULL)"
        for name in (PICKUP, DROPOFF)
        if dtypes[name] == "string"
    ]
    return delivery.select(
        *aliased_columns(
            layout=literal(detect_layout(delivery)),
            **{
                name: f"CAST({name} AS {dtype})"
                for name, dtype in LINEAGE_COLUMNS.items()
            },
            **exprs,
            bad_timestamp=" OR ".join(bad_timestamp_conditions) or "false",
        ),
        *keep,
    )


def conform_all(deliveries: Iterable[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Conform one or more deliveries and union the results."""
    return union_all(conform(delivery, keep) for delivery in deliveries)


def union_raw_deliveries(
    deliveries: Iterable[DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Union deliveries of any layout, preserving their raw values for storage or comparison.

    Unlike :func:`conform`, this applies no defaults: null, NaN and 0 stay distinct, missing columns
    are null, and unparseable timestamps keep their text in the :data:`RAW_TIMESTAMP_COLUMNS`.
    """

    def align_schema(delivery: DataFrame) -> DataFrame:
        require_columns(delivery)
        dtypes = _column_types(delivery)
        exprs = {
            name: (
                f"try_cast({name} AS DOUBLE)"
                if target_type == "double" and name in dtypes
                else _cast_sql(name, dtypes.get(name), target_type)
            )
            for name, target_type in TRIP_COLUMNS.items()
        }
        for name, raw_column in RAW_TIMESTAMP_COLUMNS.items():
            unparsed_expr = f"if({exprs[name]} IS NULL, {name}, NULL)"
            exprs[raw_column] = (
                unparsed_expr if dtypes[name] == "string" else "string(NULL)"
            )
        return delivery.select(*LINEAGE_COLUMNS, *aliased_columns(**exprs), *keep)

    return union_all(map(align_schema, deliveries))


def select_months(
    deliveries: Sequence[DataFrame], months: Iterable[int] | None
) -> list[DataFrame]:
    """Filter deliveries to ``months`` (all if ``None``); raise if a requested month has no rows."""
    if months is None:
        return list(deliveries)
    requested = set(months)
    filtered = [
        filter_months(delivery, "source_month", requested) for delivery in deliveries
    ]
    counts = monthly_counts(
        union_all(df.select("source_month") for df in filtered), "source_month"
    )
    if missing_months := sorted(requested - counts.keys()):
        raise InvalidInputError(f"no trip file for months {missing_months}")
    return filtered


def profile(deliveries: Iterable[DataFrame]) -> DataFrame:
    """Return the record count, column names and pickup time range of each source file."""

    def profile_delivery(delivery: DataFrame) -> DataFrame:
        require_columns(delivery, [PICKUP])
        pickup_expr = _cast_sql(
            PICKUP, _column_types(delivery)[PICKUP], "timestamp_ntz"
        )
        data_columns = [
            name for name in delivery.columns if name not in LINEAGE_COLUMNS
        ]
        pickups_df = delivery.select(
            *aliased_columns(
                layout=literal(detect_layout(delivery)),
                source_file="source_file",
                pickup=pickup_expr,
            )
        )
        return pickups_df.groupBy("layout", "source_file").agg(
            *aliased_columns(
                record_count="count(*)",
                column_names=literal(",".join(data_columns)),
                min_pickup="min(pickup)",
                max_pickup="max(pickup)",
            )
        )

    return union_all(map(profile_delivery, deliveries))


def _column_types(delivery: DataFrame) -> dict[str, str]:
    return {name.lower(): dtype for name, dtype in delivery.dtypes}


def _cast_sql(column: str, source_type: str | None, target_type: str) -> str:
    if source_type in (None, "void"):
        return f"CAST(NULL AS {target_type})"
    if target_type == "double":
        return nan_to_null(f"try_cast({column} AS DOUBLE)")
    if source_type == target_type:
        return column
    if target_type in _INTEGER_TYPES and source_type not in _INTEGER_TYPES:
        return truncate_to_integer(f"try_cast({column} AS DOUBLE)", target_type)
    if target_type == "timestamp_ntz" and source_type == "string":
        return parse_timestamp(column)
    if target_type == "timestamp_ntz" and source_type == "timestamp":
        return to_utc_timestamp_ntz(column)
    return f"try_cast({column} AS {target_type})"
