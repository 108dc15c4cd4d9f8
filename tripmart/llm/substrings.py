"""Exact substring deduplication across documents, using suffix automata.

Matching every document against the automata of the whole corpus would take quadratic time.
Instead, texts are split into overlapping segments, and fingerprints identify candidate pairs.
The earlier segments form the reference set, partitioned into shards of bounded size, and each
later segment is routed as a query only to the shards containing its candidates. Matching
statistics on the actual words then determine which spans to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import ragged
from tripmart.llm.automaton import SuffixAutomaton, build_automaton
from tripmart.llm.execution import (
    skew_safe_join,
    broadcast_if_small,
    fits_broadcast,
    hash_bucket,
    map_chunks,
    map_groups,
    map_sorted_groups,
    deduplicate_by_id,
    materialize,
    select_texts,
)
from tripmart.llm.postings import FingerprintStats, PostingExchange, Postings
from tripmart.llm.words import TokenizedTexts

SEGMENT_WINDOWS = 64
# Adjacent segments share a shard, in ranges short enough to keep the shards balanced.
_SEGMENTS_PER_RANGE = 64
# Hot shards are salted and replicated, so that each replica handles about this many query words.
_WORDS_PER_SALT = 1_000_000
_PASSAGES_SCHEMA = "shard long, is_reference boolean, doc_id long, start long, n_words long, words binary"
_MATCHES_SCHEMA = "doc_id long, start long, end long"
_RESULT_SCHEMA = """doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: long, end: long>>"""


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 13, shard_words: int = 100_000
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a lower ``doc_id``.

    Returns ``(doc_id, text, n_words, n_removed, removed)``: the remaining text with its formatting
    preserved, and the removed spans as word offsets, end exclusive. Words are split on ASCII
    whitespace and compared exactly. Matching uses the original input, and repeats within a single
    document are kept. Null text becomes empty. Rows with a null id are dropped, and duplicate ids
    keep only the greatest text. ``shard_words`` sizes the automata and does not affect the result.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive")
    texts = deduplicate_by_id(select_texts(documents))
    assignments = _plan_shard_assignments(texts, min_words, shard_words)
    assigned_texts = texts.join(broadcast_if_small(assignments), "doc_id")
    passages = materialize(
        map_chunks(
            assigned_texts,
            partial(_extract_passages, min_words=min_words),
            _PASSAGES_SCHEMA,
        )
    )

    reference = passages.filter("is_reference")
    automata = materialize(
        map_groups(reference, "shard", _build_shard, "shard long, automaton binary")
    )
    match_passages = _match_broadcast if fits_broadcast(automata) else _match_salted
    matches = match_passages(passages.filter("NOT is_reference"), automata, min_words)

    spans = matches.groupBy("doc_id").agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    texts_with_spans = texts.join(
        broadcast_if_small(materialize(spans)), "doc_id", "left"
    )
    return map_chunks(texts_with_spans, _remove_spans, _RESULT_SCHEMA)


def _plan_shard_assignments(
    texts: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Assign each document's candidate segments to shards, as either references or queries."""
    exchange = PostingExchange(
        texts, partial(_build_window_postings, min_words=min_words)
    )
    schema = "doc_id long, segment long, earlier_doc long, earlier_segment long"
    candidate_pairs = materialize(
        exchange.resolve(_find_earlier_segments, schema).distinct()
    )

    n_segments = (
        candidate_pairs.select("earlier_doc", "earlier_segment").distinct().count()
    )
    n_shards = max(
        math.ceil(n_segments * (SEGMENT_WINDOWS + min_words) / shard_words),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    shard = hash_bucket(
        n_shards, "earlier_doc", F.expr(f"earlier_segment div {_SEGMENTS_PER_RANGE}")
    )
    query_segments = candidate_pairs.select("doc_id", shard, F.lit(False), "segment")
    reference_segments = candidate_pairs.select(
        "earlier_doc", shard, F.lit(True), "earlier_segment"
    )
    return materialize(
        query_segments.union(reference_segments.distinct())
        .toDF("doc_id", "shard", "is_reference", "segment")
        .repartition("doc_id")
        .groupBy("doc_id", "shard", "is_reference")
        .agg(F.collect_set("segment").alias("segments"))
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("shard", "is_reference", "segments")).alias(
                "visits"
            )
        )
    )


def _build_window_postings(chunk: pa.RecordBatch, min_words: int) -> Postings:
    """Build postings for the distinct n-grams in each segment, tagged with the segment index."""
    fingerprints, rows, positions = TokenizedTexts(chunk["text"]).grams(min_words)
    segments = positions // SEGMENT_WINDOWS
    is_first = ~ragged.duplicate_mask(fingerprints, segments * len(chunk) + rows)
    return Postings(
        fingerprints[is_first],
        chunk["doc_id"].to_numpy()[rows[is_first]],
        segments[is_first],
    )


def _find_earlier_segments(postings: Postings, holders: FingerprintStats) -> list:
    has_earlier_doc = holders.earlier_docs < postings.docs
    columns = (postings.docs, postings.tags, holders.earlier_docs, holders.earlier_tags)
    return [column[has_earlier_doc] for column in columns]


def _extract_passages(chunk: pa.RecordBatch, min_words: int) -> list:
    rows = []
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    for doc_id, text, assignments in zip(
        chunk["doc_id"].tolist(), texts, chunk["visits"].tolist()
    ):
        words = text.split()
        for assignment in assignments:
            for start_segment, end_segment in _merged(
                (segment, segment + 1) for segment in assignment["segments"]
            ):
                start = start_segment * SEGMENT_WINDOWS
                passage = words[start : end_segment * SEGMENT_WINDOWS + min_words - 1]
                passage_key = (
                    assignment["shard"],
                    assignment["is_reference"],
                    doc_id,
                    start,
                )
                rows.append((*passage_key, len(passage), b" ".join(passage)))
    return list(zip(*rows))


def _build_shard(passages: pa.Table) -> list:
    sorted_passages = passages.sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )
    words = map(bytes.split, sorted_passages["words"].to_pylist())
    automaton = build_automaton(zip(sorted_passages["doc_id"].to_pylist(), words))
    return [passages["shard"][:1].to_pylist(), [automaton]]


def _match_broadcast(
    passages: DataFrame, automata: DataFrame, min_words: int
) -> DataFrame:
    """Match passages without a shuffle, against automata known to be small enough to broadcast."""
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(
        dict(automata.collect())
    )

    def match_group(rows: Iterator[dict]) -> Iterator[tuple]:
        automaton = None
        for passage in rows:
            automaton = automaton or SuffixAutomaton(
                broadcast_automata.value[passage["shard"]]
            )
            yield from _find_match_spans(automaton, passage, min_words)

    return map_sorted_groups(
        passages.sortWithinPartitions("shard"), ["shard"], match_group, _MATCHES_SCHEMA
    )


def _match_salted(
    passages: DataFrame, automata: DataFrame, min_words: int
) -> DataFrame:
    """Match passages by replicating each automaton per salt and co-partitioning it with them."""
    salt_counts = materialize(
        passages.groupBy("shard").agg(
            F.ceil(F.sum("n_words") / _WORDS_PER_SALT).alias("lanes")
        )
    )
    replicas = automata.join(broadcast_if_small(salt_counts), "shard").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    salted_passages = skew_safe_join(
        passages, salt_counts, "shard", "doc_id"
    ).withColumn("lane", hash_bucket(F.col("lanes"), "doc_id", "start"))

    def match_group(rows: Iterator[dict]) -> Iterator[tuple]:
        automaton = SuffixAutomaton(next(rows)["automaton"])
        for passage in rows:
            yield from _find_match_spans(automaton, passage, min_words)

    keys = ["shard", "lane"]
    combined = replicas.unionByName(
        salted_passages, allowMissingColumns=True
    ).repartition(*keys)
    return map_sorted_groups(
        combined.sortWithinPartitions(*keys, F.isnull("automaton")),
        keys,
        match_group,
        _MATCHES_SCHEMA,
    )


def _find_match_spans(
    automaton: SuffixAutomaton, passage: dict, min_words: int
) -> Iterator[tuple]:
    doc_id = passage["doc_id"]
    offset = passage["start"]
    words = passage["words"].split()
    for start, end in _merged(automaton.maximal_matches(words, doc_id, min_words)):
        yield doc_id, offset + start, offset + end


def _remove_spans(chunk: pa.RecordBatch) -> list:
    """Remove each span along with its trailing whitespace."""
    words = TokenizedTexts(chunk["text"])
    removed_spans = [_merged(spans or ()) for spans in chunk["spans"].to_pylist()]
    texts = []
    for row, spans in enumerate(removed_spans):
        text_start, text_end = words.byte_bounds[row : row + 2]
        offsets = [text_start, text_end]
        if spans:
            word_starts = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
            )
            offsets[1:1] = word_starts[np.ravel(spans)]
        texts.append(
            b"".join(words.data[a:b] for a, b in zip(offsets[::2], offsets[1::2]))
        )
    n_removed = [sum(end - start for start, end in spans) for spans in removed_spans]
    deduplicated_texts = pa.array(texts, pa.binary()).view(pa.string())
    return [chunk["doc_id"], deduplicated_texts, words.counts, n_removed, removed_spans]


def _merged(spans: Iterable) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
