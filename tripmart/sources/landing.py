"""Read and validate monthly ``green_tripdata_YYYY-MM.parquet`` files in the landing folder.

A large month may be a folder of that name, containing Parquet files that share one layout.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.errors import InvalidInputError
from tripmart.folders import Folder
from tripmart.functions.expressions import to_ddl, derive_columns, inline_table, literal
from tripmart.operators.months import collect_monthly_aggregates
from tripmart.schemas import LINEAGE_COLUMNS, TRIP_COLUMNS
from tripmart.session import run_in_parallel
from tripmart.sources.records import conform_all, require_columns

FILE_NAME_PATTERN = re.compile(r"green_tripdata_(\d{4})-(0[1-9]|1[0-2])\.parquet")
FILE_GLOB = "green_tripdata_????-??.parquet"

# Group 0 is the path starting at the monthly file name; groups 1 and 2 are its year and month.
_MONTHLY_PATH_PATTERN = literal(FILE_NAME_PATTERN.pattern + "(/[^/]+)?$")
_FILE, _YEAR, _MONTH = (
    f"regexp_extract(_metadata.file_path, {_MONTHLY_PATH_PATTERN}, {group})"
    for group in range(3)
)
LINEAGE_FROM_PATH = {
    "source_row": "_metadata.row_index",
    "source_file": f"coalesce(nullif({_FILE}, ''), _metadata.file_name)",
    "source_month": f"try_cast(concat({_YEAR}, {_MONTH}) AS INT)",
}

# Spark's error class for a file that it cannot decode.
_FAILED_READ_ERROR_CLASS = "FAILED_READ_FILE"


class ValidationFailure(NamedTuple):
    """The reason a month cannot load: ``unreadable``, ``missing_column`` or ``bad_timestamp``."""

    reason: str
    detail: str = ""


class Landing(NamedTuple):
    """The result of a landing folder scan: valid deliveries and validation failures by month."""

    deliveries: list[DataFrame]
    months: set[int]
    broken: dict[int, ValidationFailure]


def list_landing_paths(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map each landed month to its file or folder path, ignoring non-matching names."""
    root = Folder(spark, folder)
    matches = filter(None, map(FILE_NAME_PATTERN.fullmatch, root.names()))
    return {int(match[1] + match[2]): f"{root}/{match[0]}" for match in matches}


def scan_landing(
    spark: SparkSession, folder: str, months: Iterable[int] | None = None
) -> Landing:
    """List the files for ``months`` (all if ``None``) and read them with :func:`open_files`."""
    return open_files(spark, _list_monthly_files(spark, folder, months))


def run_on_landing(
    spark: SparkSession,
    folder: str,
    job: Callable[[Landing], DataFrame],
    months: Iterable[int] | None = None,
) -> DataFrame:
    """Run an idempotent ``job`` on the files for ``months``, retrying without corrupt months.

    Corrupt pages cannot be detected from the Parquet footer, and finding them requires scanning
    every column, so full validation runs only after a read fails. The job is then retried once with
    the corrupt months added to ``broken``. Output completed by the first attempt stays in place.
    """
    paths = _list_monthly_files(spark, folder, months)
    scan = open_files(spark, paths)
    try:
        return job(scan)
    except (PySparkException, Py4JJavaError) as error:
        if _FAILED_READ_ERROR_CLASS not in str(error):
            raise
        _, failures = validate_files(
            spark, {month: paths[month] for month in scan.months}
        )
        corrupt = {
            month: ValidationFailure(reason, f"{paths[month][0]} has a damaged page")
            for month, reason in failures.items()
            if reason == "unreadable"
        }
        if not corrupt:
            raise
    retry_scan = open_files(
        spark, {month: paths[month] for month in paths if month not in corrupt}
    )
    return job(retry_scan._replace(broken=retry_scan.broken | corrupt))


def open_files(spark: SparkSession, paths: Mapping[int, Sequence[str]]) -> Landing:
    """Read each month's files with their own schema.

    Column types drift between months, and Parquet files cannot be read with mismatched types.
    Only the footers are inspected per month; months with the same schema share one scan.
    """
    results = run_in_parallel(
        spark,
        [partial(_validate_file_schemas, spark, files) for files in paths.values()],
    )
    files_by_schema, failures = defaultdict(list), {}
    for (month, files), result in zip(paths.items(), results):
        if isinstance(result, StructType):
            files_by_schema[result] += files
        else:
            failures[month] = result
    deliveries = [
        derive_columns(spark.read.schema(schema).parquet(*files), **LINEAGE_FROM_PATH)
        for schema, files in files_by_schema.items()
    ]
    return Landing(
        deliveries or [empty_delivery(spark)], paths.keys() - failures.keys(), failures
    )


def validate_files(
    spark: SparkSession, paths: Mapping[int, Sequence[str]]
) -> tuple[Landing, dict[int, str]]:
    """Read the files in full and return the scan with a failure reason for each invalid month.

    All months share one scan. They are read individually only if it fails on a corrupt page.
    """
    scan = open_files(spark, paths)
    failures = {month: failure.reason for month, failure in scan.broken.items()}
    checks = {"bad_timestamps": "count_if(bad_timestamp)", "all_values": "max(hash(*))"}
    try:
        stats = collect_monthly_aggregates(
            conform_all(scan.deliveries), "source_month", **checks
        )
    except (PySparkException, Py4JJavaError) as error:
        if _FAILED_READ_ERROR_CLASS not in str(error):
            raise
        if len(scan.months) == 1:
            return scan, failures | dict.fromkeys(scan.months, "unreadable")
        jobs = [
            partial(validate_files, spark, {month: paths[month]})
            for month in scan.months
        ]
        for _, month_failures in run_in_parallel(spark, jobs):
            failures |= month_failures
        return scan, failures
    bad_timestamp_months = (month for month, row in stats.items() if row.bad_timestamps)
    return scan, failures | dict.fromkeys(bad_timestamp_months, "bad_timestamp")


def read_landing(
    spark: SparkSession, folder: str, months: Iterable[int] | None = None
) -> list[DataFrame]:
    """Read the deliveries for ``months``; raise if any is missing, unreadable or lacks columns."""
    requested_months = None if months is None else set(months)
    scan = scan_landing(spark, folder, requested_months)
    if scan.broken:
        raise InvalidInputError(
            "; ".join(failure.detail for failure in scan.broken.values())
        )
    if missing_months := sorted((requested_months or set()) - scan.months):
        raise InvalidInputError(f"no trip file for months {missing_months} in {folder}")
    return scan.deliveries


def empty_delivery(spark: SparkSession) -> DataFrame:
    """Return an empty delivery with the current layout."""
    return inline_table(spark, to_ddl(LINEAGE_COLUMNS | TRIP_COLUMNS), [])


def _list_monthly_files(
    spark: SparkSession, folder: str, months: Iterable[int] | None
) -> dict[int, list[str]]:
    paths = list_landing_paths(spark, folder)
    requested_months = paths if months is None else months
    return {month: [paths[month]] for month in requested_months if month in paths}


def _validate_file_schemas(
    spark: SparkSession, files: Sequence[str]
) -> StructType | ValidationFailure:
    """Return the merged schema from a month's Parquet footers, or a validation failure."""
    try:
        raw_df = spark.read.parquet(*files, mergeSchema=True)
        require_columns(raw_df)
    except (InvalidInputError, PySparkException, Py4JJavaError) as error:
        reason = (
            "missing_column" if isinstance(error, InvalidInputError) else "unreadable"
        )
        return ValidationFailure(
            reason, f"{files[0]} is unusable: {' '.join(str(error).splitlines()[:2])}"
        )
    return raw_df.schema
