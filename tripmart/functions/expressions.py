"""Helpers for building columns and DataFrames from SQL expressions and Python constants."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark substitutes ${name} even inside quotes, so a dollar sign is escaped as well.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quote_identifier(name: str) -> str:
    """Quote a column or table name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in columns.items()
    )


def literal(value: object) -> str:
    """Format a Python constant as a SQL literal. A ``datetime`` becomes a ``TIMESTAMP_NTZ``."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"{value!r}D"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case _:
            return f"'{str(value).translate(_ESCAPES)}'"


def is_in(value: str, options: Iterable[object]) -> str:
    """Build an ``IN`` predicate over the constants in ``options``, or ``false`` if it is empty."""
    in_list = ", ".join(map(literal, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def aliased_columns(**exprs: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [
        F.expr(f"{expr} AS {quote_identifier(name)}") for name, expr in exprs.items()
    ]


def derive_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def inline_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a small DataFrame from constant rows using a ``VALUES`` clause.

    Unlike with ``createDataFrame``, the optimizer knows its size and no Python worker is started.
    """
    columns = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    values = [f"({', '.join(map(literal, row))})" for row in rows]
    if not values:
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
        )
        return spark.sql(f"SELECT {nulls} WHERE false")
    casts = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(
        f"SELECT {casts} FROM VALUES {', '.join(values)} AS t({', '.join(columns)})"
    )
