"""Benchmark decontamination: detect documents that leak test items.

Benchmark items are indexed, and each document is split into sliding-window passages that are used
as queries. Items whose BM25 score reaches the threshold are then verified by word n-gram overlap,
measured separately for the question and the answer. Passages overlap by at least the length of the
longest item, so a verbatim copy always fits within one passage. A second index finds passages that
contain a long verbatim excerpt, even if it is only a small fraction of the item.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.execution import (
    broadcast_if_small,
    hash_bucket,
    map_chunks,
    apply_text_udf,
    materialize,
    select_texts,
)
from tripmart.llm.wand import Bm25Index
from tripmart.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from tripmart.operators.combining import union_all

# BM25 terms are bigrams. With unigrams, common words would push any passage over the threshold.
TERM_WORDS = 2
THRESHOLD = 0.25
# An item's word counts as leaked if it is in an n-gram of this length shared with the passage.
RUN_WORDS = 4
# Minimum overlap for a leak, as a fraction of either the question or the whole item.
QUESTION_SHARE, ITEM_SHARE = 0.7, 0.5
# The overlap must also cover at least this many words, or the whole item if it is shorter.
MIN_LEAKED_WORDS = 8
# A verbatim excerpt of this many words is always a leak, regardless of overlap fraction or score.
EXCERPT_WORDS = 13
INDEX_BYTES = 4 << 20

_MIN_STRIDE = 64
_ANSWER_PREFIX_PATTERN = re.compile(r"(?im)(?:^\s*a|\banswer)\s*:")
_LEAKS_SCHEMA = """doc_id long, text_hash long, item_id long, start long, score double,
    question_overlap double, answer_overlap double"""


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per (document, leaked item) pair, with its best-matching passage.

    ``items`` must have an ``item_id`` and either ``question`` and ``answer`` or a single ``text``.
    A text is split at its last "Answer:" marker; without one, its last third is the answer.
    Matching ignores case and ASCII punctuation, and items shorter than two words never match.
    ``threshold`` is the fraction of an item's BM25 self-score that a passage must reach to be
    verified. A passage that quotes :data:`EXCERPT_WORDS` consecutive words is always a leak.
    ``text_hash`` distinguishes rows with the same id.

    Each broadcast index covers about ``index_bytes`` of items. Larger benchmarks are sharded across
    several indexes, each requiring one pass over the documents.
    """
    _check_threshold(threshold)
    texts = select_texts(documents).withColumn("text_hash", F.xxhash64("text"))
    leaks = [
        _detect_leaks(texts, index, threshold) for index in _indexes(items, index_bytes)
    ]
    return (
        union_all(leaks)
        if leaks
        else documents.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    )


def flag_contaminated(
    documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, leaked ``item_ids`` and maximum overlaps for each row.

    Rows with a null or duplicate id are each evaluated on their own text. Null text is clean.
    """
    leaks_by_row = find_leaks(documents, items, threshold).groupBy(
        _row_key(F.col("text_hash"))
    )
    overlap_columns = ("question_overlap", "answer_overlap")
    summary_df = leaks_by_row.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in overlap_columns),
    )
    keyed_df = select_texts(documents).select("doc_id", _row_key(F.xxhash64("text")))
    return keyed_df.join(
        broadcast_if_small(materialize(summary_df)), "row_key", "left"
    ).select(
        "doc_id",
        F.isnotnull("item_ids").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in overlap_columns),
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag and return the rest unchanged.

    Rows are filtered within their partitions, so no text is shuffled regardless of how many are
    contaminated. If the benchmark needs several indexes, the remaining rows are materialized
    between passes.
    """
    _check_threshold(threshold)
    previous_index = None
    for index in _indexes(items, index_bytes):
        if previous_index:
            documents = materialize(documents)
            previous_index.unpersist()
        is_clean = apply_text_udf(
            documents.sparkSession,
            partial(_compute_clean_mask, index, threshold),
            "boolean",
        )
        documents = documents.filter(is_clean)
        previous_index = index
    return documents


class _ItemIndex:
    def __init__(self, items: list[tuple[int, str | None, str | None]]):
        self._ids = [item_id for item_id, _, _ in items]
        qa_parts = [
            part
            for _, question, answer in items
            for part in _split_question_answer(question, answer)
        ]
        words = _words(pa.array(qa_parts, pa.string()))
        self._words = [
            hashes.tolist() for hashes in np.split(words.prints, words.bounds[2:-1:2])
        ]
        question_lengths = words.counts[::2]
        item_lengths = np.diff(words.bounds[::2])
        has_both_parts = (question_lengths > 0) & (question_lengths < item_lengths)
        self._asked = np.where(
            has_both_parts, question_lengths, item_lengths - item_lengths // 3
        ).tolist()
        self._stride = max(_MIN_STRIDE, int(item_lengths.max()))
        terms = words.grams(TERM_WORDS)
        self._index = Bm25Index(terms.prints, terms.texts // 2, len(items))
        # An excerpt may span the question and the answer, with or without the answer marker.
        variants = [
            parts
            for _, *raw_parts in items
            for parts in (raw_parts, _split_question_answer(*raw_parts))
        ]
        variants = pa.array(
            [" ".join(filter(None, parts)) for parts in variants], pa.string()
        )
        ngrams = _words(variants).grams(EXCERPT_WORDS)
        self._excerpts = None
        if len(ngrams.prints):
            self._excerpts = Bm25Index(ngrams.prints, ngrams.texts // 2, len(items))

    def leaks(self, texts: pa.Array, threshold: float) -> Iterator[tuple]:
        """Yield ``(text index, item_id, start, score, question overlap, answer overlap)``."""
        words = _words(texts)
        hashes, text_indices, positions = words.grams(TERM_WORDS)
        term_ids = self._index.terms.get_indexer(hashes)
        in_vocab = np.flatnonzero(term_ids >= 0)
        last_windows = positions[in_vocab] // self._stride
        windows = np.concatenate((last_windows, np.maximum(last_windows - 1, 0)))
        passage_ids = windows * len(texts) + np.tile(text_indices[in_vocab], 2)
        hits = self._index.search(
            passage_ids, np.tile(term_ids[in_vocab], 2), threshold
        )

        excerpt_hits = self._quoted(words)
        for passage_id, item_idx in sorted(excerpt_hits - {hit[:2] for hit in hits}):
            window, text_idx = divmod(passage_id, len(texts))
            text_start, text_end = np.searchsorted(
                text_indices, [text_idx, text_idx + 1]
            )
            tokens = term_ids[text_start + window * self._stride : text_end][
                : 2 * self._stride
            ]
            hits.append(
                (passage_id, item_idx, self._index.score(tokens[tokens >= 0], item_idx))
            )

        best_matches: dict[tuple[int, int], tuple] = {}
        for passage_id, item_idx, score in hits:
            window, text_idx = divmod(passage_id, len(texts))
            tokens = words.prints[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            start = window * self._stride
            tokens = tokens[start : start + 2 * self._stride].tolist()
            if overlaps := self._verify(
                item_idx, tokens, (passage_id, item_idx) in excerpt_hits
            ):
                best_matches[text_idx, item_idx] = max(
                    best_matches.get((text_idx, item_idx), ()),
                    (*overlaps, score, -start),
                )
        for (text_idx, item_idx), (
            question_overlap,
            answer_overlap,
            score,
            start,
        ) in best_matches.items():
            yield text_idx, self._ids[
                item_idx
            ], -start, score, question_overlap, answer_overlap

    def _quoted(self, words: TokenizedTexts) -> set[tuple[int, int]]:
        """Return ``(passage id, item index)`` pairs sharing an :data:`EXCERPT_WORDS`-gram."""
        if self._excerpts is None:
            return set()
        hashes, text_indices, positions = words.grams(EXCERPT_WORDS)
        term_ids = self._excerpts.terms.get_indexer(hashes)
        in_vocab = np.flatnonzero(term_ids >= 0)
        passage_ids = (
            positions[in_vocab] // self._stride * len(words.counts)
            + text_indices[in_vocab]
        )
        hits = self._excerpts.search(
            passage_ids, term_ids[in_vocab], np.finfo(float).tiny
        )
        return {hit[:2] for hit in hits}

    def _verify(
        self, item_idx: int, passage: list[int], has_excerpt: bool
    ) -> tuple[float, float] | None:
        words = self._words[item_idx]
        question_length = self._asked[item_idx]
        width = min(RUN_WORDS, len(words))
        passage_ngrams = set(_iter_ngrams(passage, width))
        starts = [
            pos
            for pos, ngram in enumerate(_iter_ngrams(words, width))
            if ngram in passage_ngrams
        ]
        leaked_positions = {pos + offset for pos in starts for offset in range(width)}
        if len(leaked_positions) < min(MIN_LEAKED_WORDS, len(words)):
            return None
        n_question_leaked = sum(pos < question_length for pos in leaked_positions)
        is_low_overlap = n_question_leaked < QUESTION_SHARE * question_length and len(
            leaked_positions
        ) < ITEM_SHARE * len(words)
        if is_low_overlap and not has_excerpt:
            return None
        return n_question_leaked / question_length, (
            len(leaked_positions) - n_question_leaked
        ) / max(len(words) - question_length, 1)


def _check_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")


def _indexes(items: DataFrame, index_bytes: int) -> Iterator[Broadcast]:
    """Yield a broadcast :class:`_ItemIndex` for each shard of about ``index_bytes`` of items."""
    if not {"question", "answer"} <= set(items.columns):
        items = items.selectExpr(
            "item_id", "text AS question", "string(NULL) AS answer"
        )
    items = items.select(F.col("item_id").cast("long"), "question", "answer").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 0) / index_bytes)
    for shard in range(n_shards):
        if shard_items := items.filter(
            hash_bucket(n_shards, *items.columns) == shard
        ).collect():
            yield items.sparkSession.sparkContext.broadcast(_ItemIndex(shard_items))


def _compute_clean_mask(
    index: Broadcast, threshold: float, texts: pa.Array
) -> np.ndarray:
    is_clean = np.ones(len(texts), bool)
    is_clean[[text_idx for text_idx, *_ in index.value.leaks(texts, threshold)]] = False
    return is_clean


def _detect_leaks(texts: DataFrame, index: Broadcast, threshold: float) -> DataFrame:
    def search_chunk(chunk: pa.RecordBatch) -> list:
        row_indices, *leak_columns = (
            list(zip(*index.value.leaks(chunk["text"], threshold))) or [[]] * 6
        )
        row_keys = chunk.select(["doc_id", "text_hash"]).take(
            pa.array(row_indices, pa.int64())
        )
        return [*row_keys.columns, *leak_columns]

    leaks = materialize(map_chunks(texts, search_chunk, _LEAKS_SCHEMA))
    index.unpersist()
    return leaks


def _row_key(text_hash: Column) -> Column:
    """Build a null-safe join key by wrapping ``doc_id`` and the text hash in a struct."""
    fields = F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    return F.struct(*fields).alias("row_key")


def _split_question_answer(
    question: str | None, answer: str | None
) -> tuple[str | None, str | None]:
    if answer is None and (
        markers := list(_ANSWER_PREFIX_PATTERN.finditer(question or "", 1))
    ):
        question, answer = (
            question[: markers[-1].start()],
            question[markers[-1].end() :],
        )
    return question, answer


def _iter_ngrams(words: list[int], width: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(width)))


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)
