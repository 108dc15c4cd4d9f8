"""Shared Spark utilities for the text operators: Arrow UDFs, materialization, skew-safe joins."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.folders import Folder, unique_timestamped_name
from tripmart.llm import ragged
from tripmart.session import new_scratch_path, session_setting

# Target amount of text a task processes at a time. A single larger text is never split.
CHUNK_BYTES = 4 << 20
# Spark config key for the maximum size of a broadcast DataFrame, and its default.
BROADCAST_LIMIT_CONF = "spark.tripmart.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
# Number of salt buckets per join key when the lookup table is too large to broadcast.
NUM_SALTS = 4096

_ROWS_PER_BATCH = 1024
_ROW_OVERHEAD_BYTES = 24
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Small row groups keep tables with large binary values splittable and cheap to buffer.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was already imported from an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = Folder(spark, new_scratch_path(spark, "code"))
    name = f"tripmart_{unique_timestamped_name()}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}".replace(" ", "%20"))
    _contexts_with_package.add(spark.sparkContext)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    Finding duplicates shuffles only the id column, so this is cheap when ids are already unique.
    """
    non_null_df = documents.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        non_null_df.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if not duplicate_ids.count():
        return non_null_df
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids))
    rank_column = unique_column_name(documents, "rank")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    ranked_df = non_null_df.join(duplicate_ids, "doc_id", "left_semi").withColumn(
        rank_column, row_number
    )
    unique_df = non_null_df.join(duplicate_ids, "doc_id", "left_anti")
    return unique_df.union(ranked_df.where(F.col(rank_column) == 1).drop(rank_column))


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` per id, ignoring non-binary labels and ids with conflicts."""
    typed_df = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    return (
        typed_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .dropna()
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def iter_chunks(
    batch: pa.RecordBatch | pa.Array,
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split a text array, or a batch with ``text``, into chunks of about :data:`CHUNK_BYTES`."""
    texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = ragged.run_bounds(ragged.bounds_of(sizes)[:-1] // CHUNK_BYTES)
    return (batch[start:end] for start, end in zip(bounds[:-1], bounds[1:]))


def map_chunks(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Apply ``work`` to each chunk of rows, sized by ``text``. ``ddl`` is the output schema."""
    schema, arrow_schema = _resolve_schemas(rows, ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield _record_batch(work(chunk), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def apply_text_udf(
    spark: SparkSession, work: Callable[[pa.Array], np.ndarray], kind: str
) -> Column:
    """Apply ``work`` to chunks of the ``text`` column as an Arrow UDF with return type ``kind``."""
    ship_package(spark)

    def process_batch(texts):
        return pa.array(np.concatenate([work(chunk) for chunk in iter_chunks(texts)]))

    # Marked nondeterministic so that predicate pushdown never evaluates the UDF twice per row.
    return F.arrow_udf(process_batch, kind).asNondeterministic()(
        F.col("text").cast("string")
    )


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.Table], Sequence], ddl: str
) -> DataFrame:
    """Apply ``work`` to each group, with output schema ``ddl``. Callers must bound group sizes."""
    schema, arrow_schema = _resolve_schemas(rows, ddl)

    def process_group(group):
        return pa.Table.from_batches([_record_batch(work(group), arrow_schema)])

    return rows.groupBy(key).applyInArrow(process_group, schema)


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[Iterator[dict]], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Stream each group of consecutive rows with equal ``keys`` to ``work``, which yields rows.

    The caller must partition and sort the input. Unlike with :func:`map_groups`, a group need not
    fit in memory, and many small groups add little overhead.
    """
    schema, arrow_schema = _resolve_schemas(rows, ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for record in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        results = (
            row
            for _, group in groupby(records, itemgetter(*keys))
            for row in work(group)
        )
        for output_rows in batched(results, _ROWS_PER_BATCH):
            yield _record_batch(list(zip(*output_rows)), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet, clean up the upstream shuffle files, and read the table back."""
    with (
        session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"),
        session_setting(rows.sparkSession, _ARROW_BATCH_BYTES_CONF, str(CHUNK_BYTES)),
    ):
        rows.write.options(**_PARQUET_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write them to shared storage, so they survive executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def fits_broadcast(df: DataFrame) -> bool:
    """Check if a materialized table's uncompressed size is below :data:`BROADCAST_LIMIT_CONF`."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 0) < limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it fits. The shuffle join fallback assumes no key skew."""
    return F.broadcast(df) if fits_broadcast(df) else df


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str | Column,
    how: str = "left",
) -> DataFrame:
    """Join a materialized lookup table to ``rows``, which may be arbitrarily skewed on ``key``.

    If the lookup table is too large to broadcast, the join is salted: each lookup row is replicated
    to the salts that occur with its key, which spreads a hot key across many tasks. The salt is a
    hash of ``salt_by``, which should vary among rows with the same key.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    salt_column = unique_column_name(rows, "join_lane")
    salted_df = rows.withColumn(salt_column, hash_bucket(NUM_SALTS, salt_by))
    replicated_df = salted_df.select(key, salt_column).distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, salt_column], how).drop(salt_column)


def most_frequent(df: DataFrame, k: int, ties: str) -> pa.Table:
    """Return the top ``k`` rows of a materialized table by ``n``, in descending order.

    A plain top-k would send ``k`` rows from every partition to a single task, so a log-scale
    histogram of ``n`` is used first to prune rows that cannot qualify.
    """
    magnitude = F.length(F.bin("n"))
    cumulative_count = min_magnitude = 0
    for min_magnitude, row_count in sorted(
        df.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + row_count) >= k:
            break
    return (
        df.where(magnitude >= min_magnitude)
        .orderBy(F.desc("n"), ties)
        .limit(k)
        .toArrow()
    )


def deterministic_sample(rows: DataFrame, k: int, *columns: str) -> DataFrame:
    """Return the ``k`` rows with the lowest hash of ``columns``, shuffling only about ``2 * k``."""
    row_hash = F.xxhash64(*columns)
    fraction = min((2 * k + 100) / max(rows.count(), 1), 1)
    return (
        rows.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *columns)
        .limit(k)
    )


def hash_bucket(n_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash ``columns`` to a stable, uniformly distributed bucket from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets))


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(_estimate_bytes(value[field.name], field.dataType) for field in kind)
    word_size = F.lit(8).cast("long")
    if isinstance(kind, ArrayType):
        total = F.aggregate(
            value, word_size, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return F.coalesce(total, word_size)
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value) + word_size, word_size)
    return word_size


def _resolve_schemas(rows: DataFrame, ddl: str) -> tuple[StructType, pa.Schema]:
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


def _record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
