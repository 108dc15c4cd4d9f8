"""A summary table by day and pickup zone, refreshed incrementally by month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.expressions import derive_columns, aliased_columns
from tripmart.functions.numbers import exact_sum
from tripmart.operators.cleaning import build_fact, with_pickup_month
from tripmart.operators.combining import flag_new
from tripmart.operators.months import repartition_by_month, monthly_counts
from tripmart.schemas import DAILY_SUMMARY
from tripmart.warehouse import Warehouse

_KEYS = ["pickup_date_key", "pickup_location_key"]


def build_daily_summary(warehouse: Warehouse, fact: DataFrame) -> None:
    """Rebuild the entire summary table from ``fact``."""
    table = warehouse.table(DAILY_SUMMARY)
    summary = derive_columns(_summarize(fact), merge_action="'kept'")
    table.replace_months(repartition_by_month(summary, table.column), table.months())


def merge_daily_summary(warehouse: Warehouse, records: DataFrame) -> None:
    """Recompute the summary from conformed ``records``, reading only the months they cover."""
    table = warehouse.table(DAILY_SUMMARY)
    months = monthly_counts(records, "source_month")
    updates = flag_new(
        _summarize(build_fact(records)), table.read(months), _KEYS, "is_new"
    )
    merged = derive_columns(
        updates, merge_action="if(is_new, 'inserted', 'updated')"
    ).drop("is_new")
    table.replace_months(repartition_by_month(merged, table.column), months)


def read_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Read the summary, including each row's ``merge_action`` from its month's latest merge."""
    summary = warehouse.table(DAILY_SUMMARY).read()
    return derive_columns(summary, revenue="double(revenue)").drop("pickup_month")


def _summarize(fact: DataFrame) -> DataFrame:
    agg_exprs = aliased_columns(trips="count(*)", revenue=exact_sum("fare_amount"))
    return with_pickup_month(fact.groupBy(_KEYS).agg(*agg_exprs))
