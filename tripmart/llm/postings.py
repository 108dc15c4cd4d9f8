"""Find which documents share each n-gram in a corpus.

Shuffling one row per n-gram would move many times the size of the text, so postings are shuffled
as packed arrays, one row per chunk and bucket. The most frequent n-grams are counted up front and
salted, which keeps bucket size independent of both corpus size and skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import ragged
from tripmart.llm.execution import map_chunks, map_groups, most_frequent, materialize
from tripmart.llm.words import flatten_to_bytes, slice_buffer

POSTINGS_PER_BUCKET = 1_000_000
# Maximum number of salted fingerprints. The lookup table is broadcast and takes up to 16 MB.
MAX_SALTED_KEYS = 1 << 19
# Minimum counts for salting a fingerprint: within a chunk, and summed over qualifying chunks.
_SALTED_IN_CHUNK, _SALTED_IN_ALL = 4, 32


class Postings(NamedTuple):
    """N-gram occurrences as parallel arrays: fingerprint, document id and caller-defined tag."""

    prints: np.ndarray
    docs: np.ndarray
    tags: np.ndarray


class FingerprintStats(NamedTuple):
    """Corpus-wide statistics for each posting's fingerprint."""

    # Posting count. For a salted fingerprint this is a lower bound, the same for all its postings.
    counts: np.ndarray
    # A representative document containing the fingerprint, the same for all its postings.
    owners: np.ndarray
    # A posting with a lower document id if one exists, otherwise one from the same document.
    earlier_docs: np.ndarray
    earlier_tags: np.ndarray


class PostingExchange:
    """Shuffle by fingerprint the postings ``build_postings`` returns for each chunk of ``texts``.

    The constructor scans the corpus once to choose the bucket count and find hot keys to salt.
    """

    def __init__(
        self, texts: DataFrame, build_postings: Callable[[pa.RecordBatch], Postings]
    ):
        sc = texts.sparkSession.sparkContext
        n_postings, salted_keys = _profile_postings(texts, build_postings)
        self.buckets = max(
            math.ceil(n_postings / POSTINGS_PER_BUCKET), sc.defaultParallelism
        )
        self._texts = texts
        self._post = build_postings
        self._salted = sc.broadcast(salted_keys)

    def resolve(
        self, func: Callable[[Postings, FingerprintStats], Sequence], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each bucket's postings and stats. Its output must match ``schema``."""
        build_postings = self._post
        salted_keys = self._salted
        buckets = self.buckets

        def partition_chunk(chunk: pa.RecordBatch) -> list:
            postings = build_postings(chunk)
            hot_indices, hot_stats = _lookup_salted_keys(
                salted_keys.value, postings.prints
            )
            salt_indices = hot_indices[
                postings.docs[hot_indices] > hot_stats["doc"].values
            ]
            keys = postings.prints.copy()
            keys[salt_indices] ^= ragged.mix64(postings.docs[salt_indices])
            return pack(keys % buckets, *postings)

        def process_bucket(bucket: pa.Table) -> Sequence:
            postings = Postings(*unpack(bucket))
            return func(
                postings, _compute_fingerprint_stats(postings, salted_keys.value)
            )

        packed = map_chunks(self._texts, partition_chunk, packed_ddl(*Postings._fields))
        return map_groups(packed, "bucket", process_bucket, schema)


def packed_ddl(*names: str) -> str:
    """Return the DDL schema of the :func:`pack` output for the given column names."""
    return ", ".join(["bucket long", *(f"{name} binary" for name in names)])


def pack(
    buckets: np.ndarray, fingerprints: np.ndarray, *delta_columns: np.ndarray
) -> list:
    """Pack one row per bucket. Slowly changing ``delta_columns`` are delta-encoded to compress."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bounds = ragged.run_bounds(buckets[order])
    starts = bounds[:-1]
    columns = [buckets[order[starts]], slice_buffer(fingerprints[order], 8 * bounds)]
    for column in delta_columns:
        values = column[order].astype(np.int64)
        deltas = np.diff(values, prepend=0)
        deltas[starts] = values[starts]
        columns.append(slice_buffer(deltas, 8 * bounds))
    return columns


def unpack(table: pa.Table) -> list[np.ndarray]:
    """Decode the columns encoded by :func:`pack`, concatenated across all rows of ``table``."""
    columns = []
    for packed in table.columns[1:]:
        data, byte_bounds = flatten_to_bytes(packed.combine_chunks())
        values = np.frombuffer(data, np.int64)
        if columns:
            prefix_sums = ragged.bounds_of(values)
            bounds = byte_bounds // 8
            values = prefix_sums[1:] - np.repeat(
                prefix_sums[bounds[:-1]], np.diff(bounds)
            )
        columns.append(values)
    return columns


def _profile_postings(
    texts: DataFrame, build_postings: Callable
) -> tuple[int, pd.DataFrame]:
    """Return the total posting count, and each hot key's count and earliest profiled posting."""

    def count_frequent_keys(chunk: pa.RecordBatch) -> list:
        postings = build_postings(chunk)
        _, counts, first_indices = _count_fingerprints(postings)
        is_frequent = counts >= _SALTED_IN_CHUNK
        fingerprints, docs, tags = (
            np.append(column[first_indices[is_frequent]], 0) for column in postings
        )
        # The last row is a sentinel with a null fingerprint and the chunk's total count.
        keys = pa.array(
            fingerprints, mask=np.arange(len(fingerprints)) == len(fingerprints) - 1
        )
        return [keys, docs, tags, np.append(counts[is_frequent], counts.sum())]

    key_counts = materialize(
        map_chunks(texts, count_frequent_keys, "print long, doc long, tag long, n long")
        .groupBy("print")
        .agg(
            F.sum("n").alias("n"),
            F.min("doc").alias("doc"),
            F.min_by("tag", "doc").alias("tag"),
        )
        .where(F.col("print").isNull() | (F.col("n") >= _SALTED_IN_ALL))
    )
    top_keys = most_frequent(key_counts, MAX_SALTED_KEYS + 1, ties="print")
    return sum(top_keys["n"][:1].to_pylist()), top_keys.slice(1).to_pandas().set_index(
        "print"
    )


def _count_fingerprints(
    postings: Postings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return fingerprint codes and, per code, the count and posting index of the lowest doc id."""
    codes, uniques = pd.factorize(postings.prints)
    min_doc_ids = np.full(len(uniques), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, postings.docs)
    min_doc_indices = np.flatnonzero(postings.docs == min_doc_ids[codes])
    first_indices = np.full(len(uniques), len(codes))
    np.minimum.at(first_indices, codes[min_doc_indices], min_doc_indices)
    return codes, np.bincount(codes, minlength=len(uniques)), first_indices


def _lookup_salted_keys(
    salted_keys: pd.DataFrame, fingerprints: np.ndarray
) -> tuple[np.ndarray, pd.DataFrame]:
    positions = salted_keys.index.get_indexer(fingerprints)
    hot_indices = np.flatnonzero(positions >= 0)
    return hot_indices, salted_keys.take(positions[hot_indices])


def _compute_fingerprint_stats(
    postings: Postings, salted_keys: pd.DataFrame
) -> FingerprintStats:
    codes, counts, first_indices = _count_fingerprints(postings)
    first = first_indices[codes]
    stats = FingerprintStats(
        counts[codes], postings.docs[first], postings.docs[first], postings.tags[first]
    )

    hot_indices, hot_stats = _lookup_salted_keys(salted_keys, postings.prints)
    stats.counts[hot_indices], stats.owners[hot_indices] = (
        hot_stats["n"].values,
        hot_stats["doc"].values,
    )
    # Postings up to the profiled doc id were not salted, so their bucket-local result is correct.
    is_salted = postings.docs[hot_indices] > hot_stats["doc"].values
    stats.earlier_docs[hot_indices[is_salted]] = hot_stats["doc"].values[is_salted]
    stats.earlier_tags[hot_indices[is_salted]] = hot_stats["tag"].values[is_salted]
    return stats
