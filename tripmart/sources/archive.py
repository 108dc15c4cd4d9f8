"""Read and write the archive of compressed, timestamped snapshots of raw records.

The source republishes months, so a month can have several snapshots. A *snapshot* is the set of
records with the same ``source_month`` and ``archived_at``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.folders import Folder, utc_now
from tripmart.functions.expressions import (
    derive_columns,
    literal,
    aliased_columns,
    is_in,
)
from tripmart.functions.numbers import nan_to_null
from tripmart.operators.combining import union_all
from tripmart.operators.months import (
    filter_months,
    monthly_counts,
    collect_monthly_aggregates,
)
from tripmart.schemas import LINEAGE_COLUMNS, TRIP_COLUMNS
from tripmart.session import run_in_parallel
from tripmart.sources.landing import empty_delivery
from tripmart.sources.records import conform_all

_COMPLETE_MARKER = "_COMPLETE"
_NULL_ARCHIVED_AT = "CAST(NULL AS TIMESTAMP_NTZ)"


def write_archive(
    deliveries: Sequence[DataFrame], folder: str, archived_at: datetime | None = None
) -> dict[int, int]:
    """Write a snapshot of the raw deliveries, read it back and return its row count per month.

    The completion marker is written last, so a partial snapshot is never read.
    """
    spark = deliveries[0].sparkSession
    archived_at = archived_at or utc_now()
    snapshot_dir = Folder(spark, folder).new_subfolder(archived_at)
    written_dfs = []
    for index, delivery in enumerate(deliveries):
        df = derive_columns(delivery, archived_at=literal(archived_at))
        path = f"{snapshot_dir}/layout_{index}"
        df.write.parquet(path, partitionBy="source_month", compression="zstd")
        written_dfs.append(
            spark.read.schema(df.schema).parquet(path).select("source_month")
        )
    counts = monthly_counts(union_all(written_dfs), "source_month")
    snapshot_dir.write_text(_COMPLETE_MARKER, "")
    return counts


def read_archive(
    spark: SparkSession, folder: str, months: Iterable[int] | None = None
) -> DataFrame:
    """Read and conform all complete snapshots of ``months``, including ``archived_at``."""
    return conform_all(
        read_archived_deliveries(spark, folder, months), keep=["archived_at"]
    )


def read_archived_deliveries(
    spark: SparkSession, folder: str, months: Iterable[int] | None = None
) -> list[DataFrame]:
    """Read all complete snapshots of ``months`` as raw deliveries, including ``archived_at``."""
    requested_months = None if months is None else set(months)
    root = Folder(spark, folder)
    complete = [
        root / name
        for name in root.names()
        if _COMPLETE_MARKER in (root / name).names()
    ]
    paths = []
    for snapshot in complete:
        for layout in (
            snapshot / name for name in snapshot.names() if name.startswith("layout_")
        ):
            stored_months = layout.partition_values("source_month")
            if (
                stored_months
                if requested_months is None
                else stored_months & requested_months
            ):
                paths.append(str(layout))
    dfs = run_in_parallel(spark, [partial(spark.read.parquet, path) for path in paths])
    dfs = dfs or [derive_columns(empty_delivery(spark), archived_at=_NULL_ARCHIVED_AT)]
    return [filter_months(df, "source_month", requested_months) for df in dfs]


def get_latest_archive_timestamps(archive: DataFrame) -> dict[int, datetime]:
    """Return the latest ``archived_at`` for each archived month."""
    latest = collect_monthly_aggregates(
        archive, "source_month", stamp="string(max(archived_at))"
    )
    return {month: datetime.fromisoformat(row.stamp) for month, row in latest.items()}


def select_snapshots(archive: DataFrame, timestamps: dict[int, datetime]) -> DataFrame:
    """Select the given snapshot for each month, using a filter to avoid a shuffle."""
    map_entries = ", ".join(
        f"{month}, {literal(ts)}" for month, ts in timestamps.items()
    )
    pushdown_filter = is_in("archived_at", sorted(set(timestamps.values())))
    exact_filter = (
        f"archived_at = map({map_entries})[source_month]" if timestamps else "false"
    )
    return archive.filter(f"{pushdown_filter} AND {exact_filter}")


def prefer_archived(archive: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return each month's latest snapshot, falling back to its landed records if it has none."""
    latest_timestamps = get_latest_archive_timestamps(archive)
    unarchived_df = landed_df.filter(f"NOT {is_in('source_month', latest_timestamps)}")
    dfs_by_origin = {
        "archive": select_snapshots(archive, latest_timestamps),
        "landed": derive_columns(unarchived_df, archived_at=_NULL_ARCHIVED_AT),
    }

    def project_with_origin(origin: str, df: DataFrame) -> DataFrame:
        double_cols = {name for name, dtype in df.dtypes if dtype == "double"}
        exprs = {
            name: nan_to_null(name) if name in double_cols else name
            for name in TRIP_COLUMNS
        }
        return df.select(
            *aliased_columns(origin=literal(origin)),
            *LINEAGE_COLUMNS,
            "archived_at",
            *aliased_columns(**exprs),
        )

    return union_all(
        project_with_origin(origin, df) for origin, df in dfs_by_origin.items()
    )
