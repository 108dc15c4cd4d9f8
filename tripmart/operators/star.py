"""A fact table with its dimensions, and the totals from which most reports are derived.

These reports do not join the fact table itself. They add it up by its integer keys first, which
combines a busy zone's rows inside each task, and attach names to the few resulting rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.expressions import aliased_columns
from tripmart.functions.numbers import exact_sum
from tripmart.operators import calendar, codes
from tripmart.operators.locations import dim_location
from tripmart.schemas import TableSpec
from tripmart.session import checkpoint

# ``records`` counts fact rows and ``trips`` distinct trips; the sums run over all rows. Copies of
# a trip agree in every key, so even ``trips`` can be added up from finer to coarser groups.
MEASURES = {
    "records": "count(*)",
    "trips": "count(DISTINCT trip_id)",
    "fare": exact_sum("fare_amount"),
    "miles": exact_sum("trip_distance_miles"),
    "minutes": "sum(trip_duration_minutes)",
    "riders": "sum(passenger_count)",
}
_ROLLUP_MEASURES = {
    name: (
        f"coalesce(sum({name}), 0)" if name in ("records", "trips") else f"sum({name})"
    )
    for name in MEASURES
}

_FIXED_DIMENSIONS = {
    schemas.DIM_VENDOR: codes.dim_vendor,
    schemas.DIM_PAYMENT_TYPE: codes.dim_payment_type,
    schemas.DIM_RATE_CODE: codes.dim_rate_code,
    schemas.DIM_TRIP_TYPE: codes.dim_trip_type,
    schemas.DIM_DATE: calendar.dim_date,
    schemas.DIM_TIME: calendar.dim_time,
}


@dataclass(frozen=True)
class DimensionRole:
    """A fact column that refers to a dimension, whose attributes then carry ``prefix``."""

    key: str
    dimension: TableSpec
    prefix: str = ""


VENDOR = DimensionRole("vendor_key", schemas.DIM_VENDOR)
PAYMENT = DimensionRole("payment_type_key", schemas.DIM_PAYMENT_TYPE)
RATE = DimensionRole("rate_code_key", schemas.DIM_RATE_CODE)
TRIP_TYPE = DimensionRole("trip_type_key", schemas.DIM_TRIP_TYPE)
PICKUP_DAY = DimensionRole("pickup_date_key", schemas.DIM_DATE)
PICKUP_TIME = DimensionRole("pickup_time_key", schemas.DIM_TIME)
PICKUP_ZONE = DimensionRole("pickup_location_key", schemas.DIM_LOCATION, "pickup_")
DROPOFF_ZONE = DimensionRole("dropoff_location_key", schemas.DIM_LOCATION, "dropoff_")


def standard_dimension(spec: TableSpec, zones: DataFrame) -> DataFrame:
    """The rows with which a new warehouse starts the dimension ``spec``."""
    if spec == schemas.DIM_LOCATION:
        return dim_location(zones)
    return _FIXED_DIMENSIONS[spec](zones.sparkSession)


def roll_up_totals(totals: DataFrame, *columns: str) -> DataFrame:
    """Add totals up into coarser groups, such as zones that share a name."""
    return totals.groupBy(*columns).agg(*aliased_columns(**_ROLLUP_MEASURES))


class Star:
    """Fact rows together with a way to get each dimension.

    Counting a repeated trip once means shuffling every trip id, by far the costliest step of any
    report. Set ``unique_ids`` to skip it where no id can repeat: in a table that only this library
    has loaded, or one that has been repaired.
    """

    def __init__(
        self,
        fact: DataFrame,
        dimension: Callable[[TableSpec], DataFrame],
        unique_ids: bool = False,
    ):
        self.fact = fact
        self.dimension = dimension
        self.unique_ids = unique_ids

    @classmethod
    def of(cls, fact: DataFrame, zones: DataFrame, unique_ids: bool = False) -> Star:
        """Fact rows with the standard dimensions and the locations of a zone list."""
        return cls(fact, lambda spec: standard_dimension(spec, zones), unique_ids)

    def trips(self, *columns: str) -> DataFrame:
        """One row per trip, with its ``trip_id`` and the given columns or SQL expressions."""
        rows = self.fact.selectExpr("trip_id", *columns)
        return rows if self.unique_ids else rows.distinct()

    def members(self, role: DimensionRole) -> DataFrame:
        """A role's dimension, with its key named as in the fact table."""
        key, *attributes = role.dimension.column_names
        return self.dimension(role.dimension).selectExpr(
            f"{key} AS {role.key}",
            *(f"{name} AS {role.prefix}{name}" for name in attributes),
        )

    def totals(self, *keys: str) -> DataFrame:
        """The :data:`MEASURES` per combination of fact columns. Unused ones are not computed."""
        measures = MEASURES | {"trips": "count(*)"} if self.unique_ids else MEASURES
        return self.fact.groupBy(*keys).agg(*aliased_columns(**measures))

    def by(self, *roles: DimensionRole) -> DataFrame:
        """Totals per member of the roles, with their attributes. Keys without a member drop out."""
        totals = self.totals(*(role.key for role in roles))
        for role in roles:
            totals = totals.join(self.members(role), role.key)
        return totals

    def during(self, first_month: int, last_month: int) -> Star:
        """The star of a range of months, which reads no other partitions or row groups."""
        fact = self.fact.filter(
            f"pickup_date_key BETWEEN {first_month}00 AND {last_month}99"
        )
        if "pickup_month" in fact.columns:
            fact = fact.filter(f"pickup_month BETWEEN {first_month} AND {last_month}")
        return Star(fact, self.dimension, self.unique_ids)


class SummarizedStar(Star):
    """A star that reads its fact table once and serves many reports from the stored totals.

    It can total by any subset of one of its ``key_sets``.
    """

    def __init__(self, star: Star, key_sets: Sequence[Sequence[str]]):
        super().__init__(star.fact, star.dimension, star.unique_ids)
        keys = list(dict.fromkeys(key for key_set in key_sets for key in key_set))
        rows = star.fact
        measures = MEASURES | {"trips": "count(*)"}
        if not star.unique_ids:
            rows = rows.groupBy("trip_id", *keys).agg(
                *aliased_columns(**MEASURES | {"trips": "1"})
            )
            measures = _ROLLUP_MEASURES
        summary = rows.groupingSets(key_sets, *keys).agg(
            F.grouping_id().alias("key_set"), *aliased_columns(**measures)
        )
        self._summary = checkpoint(summary)
        self._key_sets = {
            int("".join("0" if key in key_set else "1" for key in keys), 2): set(
                key_set
            )
            for key_set in key_sets
        }

    def totals(self, *keys: str) -> DataFrame:
        """The same totals as from the fact table, taken from the first key set that has them."""
        for grouping_id, key_set in self._key_sets.items():
            if key_set.issuperset(keys):
                return roll_up_totals(
                    self._summary.filter(f"key_set = {grouping_id}"), *keys
                )
        raise ValueError(f"the summary holds no totals by {', '.join(keys)}")
