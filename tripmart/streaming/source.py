"""Feeds: streaming sources that pass micro-batches of conformed trip records to a sink function."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tripmart.functions.expressions import to_ddl
from tripmart.schemas import LINEAGE_COLUMNS, TRIP_COLUMNS, TableSpec
from tripmart.sources.records import conform
from tripmart.warehouse import Warehouse

# Cap the micro-batch size to limit how much of a backlog is reprocessed after a failure.
BATCH_LIMIT = {"maxBytesPerTrigger": str(64 * 2**30)}

Sink = Callable[[DataFrame, int], None]


class Feed(Protocol):
    """A streaming record source. On restart, the last batch may be replayed with the same id."""

    def start(
        self, warehouse: Warehouse, target: TableSpec, sink: Sink, every: str | None
    ) -> StreamingQuery:
        """Start the query, storing its checkpoint with the ``target`` table.

        ``every`` is the trigger interval; ``None`` processes all available data and then stops.
        """


class RecordFeed:
    """A feed over a Parquet file or growing folder with the current schema and lineage columns."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] = BATCH_LIMIT
    ):
        parent, _, name = path.rstrip("/").rpartition("/")
        # The file source accepts a single file only when it is given as a glob pattern.
        pattern = f"{escape_glob(parent or '.')}/{{{escape_glob(name)}}}"
        reader = build_file_stream_reader(
            spark, to_ddl(LINEAGE_COLUMNS | TRIP_COLUMNS), options
        )
        self._records = conform(reader.parquet(pattern))

    def start(
        self, warehouse: Warehouse, target: TableSpec, sink: Sink, every: str | None
    ) -> StreamingQuery:
        """See :class:`Feed`."""
        return start_batch_query(
            self._records, warehouse.progress_folder(target), sink, every
        )


def start_batch_query(
    df: DataFrame, checkpoint_dir: str, sink: Sink, every: str | None
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every``, or ``availableNow`` if ``None``."""
    writer = df.writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint_dir
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()


def build_file_stream_reader(
    spark: SparkSession, schema: str, options: Mapping[str, str]
) -> DataStreamReader:
    """Build a stream reader that accepts files of any age; ``maxFileAge`` defaults to one week."""
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .options(**options)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
