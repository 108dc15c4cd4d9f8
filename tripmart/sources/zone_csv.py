"""Readers for the zone lookup CSV: a header, then id, borough, zone name and service zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.expressions import literal, aliased_columns
from tripmart.sources.dataset import ZONE_SCHEMA

# A field is either unquoted, or quoted with inner quotes doubled. Possessive quantifiers prevent
# backtracking, so matching stays linear and does not overflow the stack on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_ID_FIELD_PATTERN = r'("[0-9]{1,18}"|[0-9]{1,18})'
_LINE_PATTERN = literal(
    rf"\A{_ID_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"
)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup CSV in FAILFAST mode. ``N/A`` stays a string; only empty fields are null."""
    return spark.read.csv(
        path, schema=ZONE_SCHEMA, header=True, escape='"', mode="FAILFAST"
    )


def parse_zone_lines(lines_df: DataFrame) -> DataFrame:
    """Parse numbered lines (``line_no``, ``line_text``) and flag the malformed ones.

    Spark's CSV reader silently repairs stray and unclosed quotes, so lines are validated against
    a strict regex instead. The header and empty lines are skipped. For a line that does not
    match, ``is_valid`` is false and all parsed fields are null.
    """
    header_line_no = lines_df.agg(F.min("line_no")).scalar()
    data_lines_df = lines_df.filter(
        (F.col("line_no") != header_line_no) & (F.col("line_text") != "")
    )
    return data_lines_df.select(
        *aliased_columns(
            line_no="line_no",
            location_id=f"bigint({_extract_field_sql(1)})",
            borough=_extract_field_sql(2),
            zone_name=_extract_field_sql(3),
            service_zone=_extract_field_sql(4),
            is_valid=f"line_text RLIKE {_LINE_PATTERN}",
        )
    )


def deduplicate_zones(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate parsed lines by ``location_id``, keeping the last valid line for each id."""
    latest_exprs = {
        name: f"max_by({name}, line_no)"
        for name in ("borough", "zone_name", "service_zone")
    }
    return (
        parsed_df.filter("is_valid")
        .groupBy("location_id")
        .agg(*aliased_columns(**latest_exprs))
    )


def _extract_field_sql(group_index: int) -> str:
    field = f"regexp_extract(line_text, {_LINE_PATTERN}, {group_index})"
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')"""
