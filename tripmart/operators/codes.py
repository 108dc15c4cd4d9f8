"""Static dimensions for the meter's vendor, payment, rate and trip-type codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.expressions import inline_table
from tripmart.schemas import DIM_PAYMENT_TYPE, DIM_RATE_CODE, DIM_TRIP_TYPE, DIM_VENDOR

UNKNOWN_KEY = -1

# The published meter codes. Each row is: code, name, [electronic payment flag,] active flag.
VENDORS = (
    (1, "Creative Mobile Technologies", True),
    (2, "VeriFone Inc.", True),
    (UNKNOWN_KEY, "Unknown", False),
)
PAYMENT_TYPES = (
    (1, "Credit card", True, True),
    (2, "Cash", False, True),
    (3, "No charge", False, True),
    (4, "Dispute", False, True),
    (5, "Unknown", False, False),
    (6, "Voided trip", False, False),
    (UNKNOWN_KEY, "Unknown", False, False),
)
RATE_CODES = (
    (1, "Standard rate", True),
    (2, "JFK", True),
    (3, "Newark", True),
    (4, "Nassau or Westchester", True),
    (5, "Negotiated fare", True),
    (6, "Group ride", True),
    (UNKNOWN_KEY, "Unknown", False),
)
TRIP_TYPES = (
    (1, "Street-hail", True),
    (2, "Dispatch", True),
    (UNKNOWN_KEY, "Unknown", False),
)


def dim_vendor(spark: SparkSession) -> DataFrame:
    """Build the taxi meter vendor dimension."""
    return inline_table(spark, DIM_VENDOR.schema, VENDORS)


def dim_payment_type(spark: SparkSession) -> DataFrame:
    """Build the payment type dimension.

    Code 5 and the unknown key share a name, so reports merge them.
    """
    return inline_table(spark, DIM_PAYMENT_TYPE.schema, PAYMENT_TYPES)


def dim_rate_code(spark: SparkSession) -> DataFrame:
    """Build the rate code dimension."""
    return inline_table(spark, DIM_RATE_CODE.schema, RATE_CODES)


def dim_trip_type(spark: SparkSession) -> DataFrame:
    """Build the trip type dimension (street-hail or dispatch)."""
    return inline_table(spark, DIM_TRIP_TYPE.schema, TRIP_TYPES)
