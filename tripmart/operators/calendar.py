"""The date and time dimensions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.expressions import literal, aliased_columns, is_in
from tripmart.functions.times import SLOT_MINUTES, date_key

FIRST_DAY = date(2018, 1, 1)
LAST_DAY = date(2030, 12, 31)

# Calendar labels and the months or hours that each label covers.
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}
DAY_PARTS = {
    "Morning": range(5, 12),
    "Afternoon": range(12, 17),
    "Evening": range(17, 21),
    "Night": (*range(21, 24), *range(5)),
}
BUSINESS_HOURS = range(9, 17)
RUSH_HOURS = (7, 8, 17, 18)


def dim_date(
    spark: SparkSession,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    week_starts_on: str = "Monday",
) -> DataFrame:
    """Return one row per day from ``first`` to ``last`` inclusive; empty if ``last < first``."""
    offsets = spark.range(0, (last - first).days + 1, numPartitions=1)
    days = offsets.select(
        *aliased_columns(full_date=f"date_add({literal(first)}, int(id))")
    )
    return describe_days(days, week_starts_on)


def describe_days(days: DataFrame, week_starts_on: str = "Monday") -> DataFrame:
    """Derive date attributes from ``full_date``; ``day_of_week`` is 0 on ``week_starts_on``."""
    return days.select(
        *aliased_columns(
            date_key=date_key("full_date"),
            full_date="full_date",
            year="year(full_date)",
            quarter="quarter(full_date)",
            month="month(full_date)",
            day="day(full_date)",
            day_of_week=f"pmod(weekday(full_date) - {DAY_NAMES.index(week_starts_on)}, 7)",
            week_of_year="weekofyear(full_date)",
            day_name=_name_at_position(DAY_NAMES, "weekday(full_date) + 1"),
            month_name=_name_at_position(MONTH_NAMES, "month(full_date)"),
            season=_group_label(SEASONS, "month(full_date)"),
            is_weekend=f"weekday(full_date) >= {DAY_NAMES.index('Saturday')}",
            is_holiday="false",
        )
    )


def dim_time(spark: SparkSession, rush_hours: Iterable[int] = RUSH_HOURS) -> DataFrame:
    """Return one row for each of the 96 quarter-hour slots in a day."""
    slots = spark.range(0, 24 * 60, SLOT_MINUTES, numPartitions=1)
    return slots.select(
        *aliased_columns(hour="int(id div 60)", minute="int(id % 60)")
    ).select(
        *aliased_columns(
            time_key="hour * 100 + minute",
            hour="hour",
            minute="minute",
            hour_12="pmod(hour - 1, 12) + 1",
            am_pm="if(hour < 12, 'AM', 'PM')",
            time_of_day=_group_label(DAY_PARTS, "hour"),
            is_business_hours=is_in("hour", BUSINESS_HOURS),
            is_rush_hour=is_in("hour", rush_hours),
        )
    )


def _name_at_position(names: list[str], position: str) -> str:
    return f"elt({position}, {', '.join(map(literal, names))})"


def _group_label(groups: dict[str, Iterable[int]], value_expr: str) -> str:
    cases = (
        f"WHEN {is_in(value_expr, values)} THEN '{label}'"
        for label, values in groups.items()
    )
    return f"CASE {' '.join(cases)} END"
