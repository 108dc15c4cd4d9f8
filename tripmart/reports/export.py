"""Writing the management report: one table per result, and a manifest that lists them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmart.folders import Folder
from tripmart.functions.expressions import inline_table
from tripmart.operators.star import Star, SummarizedStar
from tripmart.reports import management
from tripmart.session import run_in_parallel

Report = Callable[[Star], DataFrame]

# The sections of the report in order, each with its tables.
SECTIONS: dict[str, tuple[Report, ...]] = {
    "Executive KPIs": (management.executive_kpis, management.executive_zones),
    "Demand": (management.demand_summary, management.demand_heatmap),
    "Revenue": (management.revenue_by_zone, management.revenue_by_vendor),
    "Efficiency": (management.efficiency_summary, management.efficiency_by_zone),
    "Spatial Flow": (management.spatial_flow,),
    "Passenger Behavior": (management.passenger_distribution,),
    "Payment": (management.payment_analysis, management.payment_by_rate),
    "Vendor Performance": (management.vendor_performance,),
}

# Options for writing and reading under which any name, and null, survives the round trip.
FORMATS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Every table of the report is a rollup of the totals by one of these sets of keys.
_KEY_SETS = (
    ("vendor_key", "payment_type_key", "rate_code_key", "passenger_count"),
    ("pickup_location_key", "dropoff_location_key"),
    ("pickup_date_key", "pickup_time_key"),
)
_MANIFEST_SCHEMA = "report_no int, section string, report string, row_count bigint"


class Export(NamedTuple):
    """Where a report was written, and its manifest as read back."""

    folder: str
    manifest: DataFrame


def export_report(star: Star, destination: str, file_format: str = "parquet") -> Export:
    """Write all tables into a new time-stamped folder under ``destination``.

    The fact table is scanned once for all of them. The manifest is written last; if any table
    fails, the job fails and takes its unfinished folder away.
    """
    spark = star.fact.sparkSession
    options = FORMATS[file_format]
    summarized = SummarizedStar(star, _KEY_SETS)
    folder = Folder(spark, destination).new_subfolder()

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.save(f"{folder}/{name}", file_format, **options)
        return spark.read.load(f"{folder}/{name}", file_format, rows.schema, **options)

    def entry(number: int, section: str, report: Report) -> tuple[int, str, str, int]:
        return (
            number,
            section,
            report.__name__,
            store(report(summarized), report.__name__).count(),
        )

    tables = [
        (section, report) for section, reports in SECTIONS.items() for report in reports
    ]
    try:
        jobs = [
            partial(entry, number, *table)
            for number, table in enumerate(tables, start=1)
        ]
        manifest = inline_table(
            spark, _MANIFEST_SCHEMA, run_in_parallel(spark, jobs)
        ).coalesce(1)
        return Export(str(folder), store(manifest, "manifest"))
    except Exception:
        folder.remove()
        raise
