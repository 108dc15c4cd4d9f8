"""Train a class-based bigram language model (Brown et al., 1992) and score documents with it.

A word's probability is P(class | previous class) * P(word | class). Frequent words are assigned to
classes by exchange clustering. All other words share one rare-word class, where each keeps its
exact count and unknown words get as much probability mass as the singletons. The vocabulary table
can be any size: its head (the most frequent words) is broadcast, and its long tail is joined.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import ragged
from tripmart.llm.execution import (
    map_chunks,
    map_groups,
    most_frequent,
    materialize,
    select_texts,
)
from tripmart.llm.word_classes import (
    PARTIAL_BIGRAM_COUNTS_SCHEMA,
    count_bigrams_by_shard,
    cluster_words,
    compute_shard_boundaries,
)
from tripmart.llm.words import TokenizedTexts

# Words below this count have too little bigram context to be clustered reliably.
MIN_CLUSTERED_COUNT = 5
# Absolute discount subtracted from each observed class bigram to leave mass for unseen ones.
DISCOUNT = 0.75
# Longer words are replaced by their digest. This bounds the head vocabulary in bytes while keeping
# every frequent word in it, so the tail join has no hot keys.
MAX_WORD_LENGTH = 64
_ENCODED_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, codes binary, tail array<binary>"
)
# monotonically_increasing_id stores the partition id above this many low-order bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent words by descending count, broadcast for lookup without a join."""

    words: pa.Array
    counts: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` has ``(word, n, symbol)``; the empty word marks end of text.

    ``classes`` is indexed by symbol. Clustered words are numbered by descending frequency, followed
    by one symbol for all other words and one for the text boundary.
    """

    vocabulary: DataFrame
    head: HeadVocabulary
    classes: np.ndarray
    class_counts: np.ndarray
    n_tokens: int
    n_distinct: int
    n_singletons: int

    def transitions(self) -> np.ndarray:
        """Return class transition probabilities, smoothed by interpolated absolute discounting."""
        counts = self.class_counts
        unigram_probs = counts.sum(axis=0) + (np.bincount(self.classes) > 0)
        unigram_probs /= unigram_probs.sum()
        discounted = np.maximum(counts - DISCOUNT, 0) / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        )
        return discounted + (1 - discounted.sum(axis=1, keepdims=True)) * unigram_probs


def fit_class_model(
    documents: DataFrame,
    n_classes: int = 48,
    *,
    head_words: int = 200_000,
    sweeps: int = 3,
) -> ClassModel:
    """Count words and bigrams, and cluster words seen at least :data:`MIN_CLUSTERED_COUNT` times.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended; a
    null text has only that token. Duplicate rows are all counted. ``head_words`` limits the
    broadcast size and does not affect scores. For empty input, end-of-text tokens and unknown words
    are equally likely.
    """
    texts = documents.selectExpr("bigint(NULL) AS doc_id", "string(text) AS text")
    partial_counts = map_chunks(texts, _count_words, "word binary, n long")
    word_counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    totals = word_counts.agg(
        F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)
    ).first()
    n_tokens, n_distinct, n_singletons = (n or 0 for n in totals)

    is_word = F.length("word") > 0
    top_words = most_frequent(word_counts.filter(is_word), head_words, ties="word")
    head = HeadVocabulary(
        top_words["word"].combine_chunks().cast(pa.large_binary()),
        top_words["n"].to_numpy(),
    )

    is_frequent = is_word & (F.col("n") >= MIN_CLUSTERED_COUNT)
    frequent_words = _assign_symbols(word_counts.filter(is_frequent))
    runs = sorted(frequent_words.groupBy("n").count().collect(), reverse=True)
    run_lengths = [length for _, length in runs]
    token_counts = [n * length for n, length in runs]
    n_clustered = sum(run_lengths)
    n_head = len(head.words)
    shard_bounds = compute_shard_boundaries(
        [*run_lengths, 2], [*token_counts, n_tokens - sum(token_counts)]
    )

    def count_bigrams(chunk: pa.Table) -> list:
        return count_bigrams_by_shard(
            *_extract_bigrams(chunk, _unpack_codes(chunk), n_head, n_clustered),
            shard_bounds,
        )

    chunks = _encoded(texts, head, frequent_words.select("word", "symbol"))
    partial_bigram_counts = map_groups(
        chunks, "chunk", count_bigrams, PARTIAL_BIGRAM_COUNTS_SCHEMA
    )
    classes, class_counts = cluster_words(
        partial_bigram_counts, n_clustered, 2, n_classes, sweeps
    )

    unclustered = word_counts.filter(~is_frequent).withColumn(
        "symbol", n_clustered + (~is_word).cast("long")
    )
    vocabulary = frequent_words.unionByName(unclustered)
    return ClassModel(
        vocabulary, head, classes, class_counts, n_tokens, n_distinct, n_singletons
    )


def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score every input row, including rows with null or duplicate ids.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the text's
    log10 probability), ``perplexity`` and ``unigram_score`` (a baseline from a unigram model with
    add-one smoothing).
    """
    unknown_count = model.n_singletons + 1
    class_totals = model.class_counts.sum(axis=0)
    n_end_tokens = class_totals[-1]
    class_totals[-2:] = class_totals[-2] + unknown_count, 1
    # Combine each transition probability with the emission denominator of its target class.
    log_weights = np.log10(
        np.maximum(model.transitions(), np.finfo(float).tiny)
        / np.maximum(class_totals, 1)
    )
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.head.counts, model.classes)
    )

    def score_chunk(chunk: pa.Table) -> list:
        head_counts, classes = model_bc.value
        codes = _unpack_codes(chunk)
        lengths = _flatten_list_column(chunk, "lengths").to_numpy()
        bounds = ragged.bounds_of(lengths)
        previous, current = _extract_bigrams(
            chunk, codes, len(head_counts), len(classes) - 2
        )
        transition_scores = ragged.segment_sums(
            log_weights[classes[previous], classes[current]],
            ragged.bounds_of(lengths + 1),
        )
        counts = _lookup_vocabulary_column(chunk, "n", head_counts, 0)[codes]
        return [
            _flatten_list_column(chunk, "doc_ids"),
            lengths + 1,
            ragged.segment_sums(counts > 0, bounds) + (n_end_tokens > 0),
            ragged.segment_sums(np.log10(counts + 1), bounds)
            + math.log10(n_end_tokens + 1),
            ragged.segment_sums(
                np.log10(np.where(counts > 0, counts, unknown_count)), bounds
            )
            + transition_scores,
        ]

    chunks = _encoded(select_texts(documents), model.head, model.vocabulary)
    schema = "doc_id long, n_tokens long, n_known long, count_logs double, score double"
    log_normalizer = F.col("n_tokens") * math.log10(
        model.n_tokens + model.n_distinct + 1
    )
    return map_groups(chunks, "chunk", score_chunk, schema).select(
        "doc_id",
        "n_tokens",
        "n_known",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        (F.col("count_logs") - log_normalizer).alias("unigram_score"),
    )


def _assign_symbols(word_counts: DataFrame) -> DataFrame:
    """Add a zero-based ``symbol`` by descending frequency, matching the head vocabulary order."""
    ordered = word_counts.orderBy(F.desc("n"), "word").withColumn(
        "id", F.monotonically_increasing_id()
    )
    ordered = materialize(ordered).withColumn(
        "part", F.shiftright("id", _ROW_BITS).cast("int")
    )
    partition_sizes = dict(ordered.groupBy("part").count().collect())
    partition_offsets = ragged.bounds_of(
        [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
    )
    symbol = F.lit(partition_offsets.tolist())[F.col("part")] + F.col("id") % (
        1 << _ROW_BITS
    )
    return ordered.select("word", "n", symbol.alias("symbol"))


def _encoded(
    texts: DataFrame, head: HeadVocabulary, vocabulary: DataFrame
) -> DataFrame:
    """Dictionary-encode words as ``codes``, returning one row per ``chunk`` of texts.

    A code indexes the head vocabulary followed by the chunk's ``n_tail`` other distinct words. For
    tail words found in ``vocabulary``, array columns hold their tail index (``place``) and their
    vocabulary values.
    """
    head_bc = texts.sparkSession.sparkContext.broadcast(head.words)

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        words = TokenizedTexts(chunk["text"], lower=True)
        keys = _vocabulary_keys(words)
        codes = (
            pc.index_in(keys, head_bc.value).fill_null(-1).to_numpy().astype(np.int64)
        )
        tail_indices = np.flatnonzero(codes < 0)
        codes[tail_indices] = len(head_bc.value) + np.arange(len(tail_indices))
        return [
            [chunk["doc_id"].to_pylist()],
            [words.counts],
            [ragged.pack(codes[words.codes])],
            pa.LargeListArray.from_arrays(
                [0, len(tail_indices)], keys.take(tail_indices)
            ),
        ]

    chunks = map_chunks(texts, encode_chunk, _ENCODED_SCHEMA)
    chunks = materialize(
        chunks.withColumns(
            {"chunk": F.monotonically_increasing_id(), "n_tail": F.size("tail")}
        )
    )
    lookup_columns = ("place", *vocabulary.drop("word").columns)
    tail_lookups = materialize(
        chunks.select("chunk", F.posexplode("tail").alias("place", "word"))
        .join(vocabulary, "word")
        .repartition("chunk")
        .groupBy("chunk")
        .agg(*(F.collect_list(name).alias(name) for name in lookup_columns))
    )
    return chunks.drop("tail").join(tail_lookups.hint("merge"), "chunk", "left")


def _unpack_codes(chunk: pa.Table) -> np.ndarray:
    return ragged.unpack(chunk["codes"][0].as_py())


def _flatten_list_column(chunk: pa.Table, name: str) -> pa.Array:
    return chunk[name].combine_chunks().flatten()


def _lookup_vocabulary_column(
    chunk: pa.Table, name: str, head_values: np.ndarray, default: int
) -> np.ndarray:
    """Return the values of vocabulary column ``name``, indexed by the chunk's word codes."""
    tail_values = np.full(chunk["n_tail"][0].as_py(), default)
    tail_values[_flatten_list_column(chunk, "place").to_numpy()] = _flatten_list_column(
        chunk, name
    ).to_numpy()
    return np.concatenate((head_values, tail_values))


def _extract_bigrams(
    chunk: pa.Table, codes: np.ndarray, n_head: int, n_clustered: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current symbol for each word and end-of-text token."""
    head_symbols = np.minimum(np.arange(n_head), n_clustered)
    symbols = _lookup_vocabulary_column(chunk, "symbol", head_symbols, n_clustered)[
        codes
    ]
    boundary = n_clustered + 1
    bounds = ragged.bounds_of(_flatten_list_column(chunk, "lengths").to_numpy())
    return np.insert(symbols, bounds[:-1], boundary), np.insert(
        symbols, bounds[1:], boundary
    )


def _vocabulary_keys(words: TokenizedTexts) -> pa.Array:
    """Return a batch's distinct words, replacing overlong ones with their digest.

    Digests are prefixed with a space so that they cannot collide with real words.
    """
    keys = words.vocabulary
    too_long = pc.greater(pc.binary_length(keys), MAX_WORD_LENGTH)
    if not too_long.true_count:
        return keys
    digests = [
        b" " + hashlib.sha256(word).digest() for word in keys.filter(too_long).tolist()
    ]
    return pc.replace_with_mask(keys, too_long, pa.array(digests, keys.type))


def _count_words(chunk: pa.RecordBatch) -> list:
    words = TokenizedTexts(chunk["text"], lower=True)
    keys_with_end = pa.concat_arrays(
        [_vocabulary_keys(words), pa.array([b""], pa.large_binary())]
    )
    return [keys_with_end, np.append(np.bincount(words.codes), len(chunk))]
