"""A naive Bayes SVM (NBSVM) text classifier (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each indicator feature is scaled by its
log-count ratio between the two classes, and a linear hinge-loss model is fitted to the result. In
addition to word n-grams, word-shape n-grams detect all-caps text, symbol noise, tables and repeated
words in any language from few examples.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm import ragged
from tripmart.llm.execution import (
    broadcast_if_small,
    map_chunks,
    map_groups,
    deduplicate_by_id,
    apply_text_udf,
    resolve_labels,
    deterministic_sample,
    materialize,
    select_texts,
)
from tripmart.llm.svm import fit_linear_svm
from tripmart.llm.words import TokenizedTexts, slice_buffer

# Word n-grams hash to the lower half of the feature space, and shape n-grams to the upper half.
NUM_FEATURES = 1 << 21
_FEATURES_PER_FAMILY = NUM_FEATURES // 2
# A word's shape is its first, middle and last byte; bytes in the same class are treated as equal.
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.digits.encode(),
    b"#$%&*+<=>@^~",
)
_WORD_SHAPE_TABLE = bytes.maketrans(
    b"".join(_CHARACTER_CLASSES),
    b"".join(char_class[:1] * len(char_class) for char_class in _CHARACTER_CLASSES),
)
# Sentinel shape for a word that repeats the previous word.
_REPEAT_MARKER = -1
# Long texts contain nearly every shape, so shape n-gram frequency is thermometer-encoded: one
# indicator is set for each percentage point of the text's word count that the n-gram accounts for.
_SHARE_STEPS = 100
# A text on the margin gets a score of about 0.9 or 0.1.
_SCORE_SLOPE = 2.2


@dataclass(frozen=True)
class TextClassifier:
    """A linear model with one weight per feature, premultiplied by the log-count ratio."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score texts from 0 to 1, where >= 0.5 is class 1. Null or blank texts use only the bias."""
        features, offsets = _extract_features(texts)
        margins = ragged.segment_sums(
            self.weights[features] * _normalized_feature_values(features, offsets),
            offsets,
        )
        return (1 + np.tanh(_SCORE_SLOPE * (margins + self.bias) / 2)) / 2

    def score_column(self, spark: SparkSession) -> Column:
        """Return a column that applies :meth:`scores` to the ``text`` column."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark, lambda texts: broadcast_model.value.scores(texts), "double"
        )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_indicators: int = 10_000_000,
    cost: float = 1.0,
) -> TextClassifier:
    """Train a classifier on text features only, using ``(doc_id, label)`` rows labelled 0 or 1.

    Training runs in one task on a deterministic sample of whole labelled texts, capped at
    ``max_rows`` rows and ``max_indicators`` n-grams in total. Null and conflicting labels are
    ignored, and rows are deduplicated by id, keeping the lexicographically greatest text.
    With no examples every text scores 0.5; with only one class the model always predicts it.
    """
    texts_df = deduplicate_by_id(select_texts(documents))
    matched_labels_df = resolve_labels(labels).join(texts_df.select("doc_id"), "doc_id")
    sampled_labels_df = materialize(
        deterministic_sample(materialize(matched_labels_df), max_rows, "doc_id")
    )
    sample_df = texts_df.join(broadcast_if_small(sampled_labels_df), "doc_id")

    examples_df = map_chunks(
        sample_df, _build_examples, "doc_id long, label int, n long, features binary"
    )
    window = Window.partitionBy("task").orderBy(F.xxhash64("doc_id"))
    training_df = (
        materialize(examples_df.withColumn("task", F.lit(0)))
        .withColumn(
            "total", F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0))
        )
        .filter(F.col("total") <= max_indicators)
    )
    model_df = map_groups(
        training_df,
        "task",
        partial(_fit_weights, cost=cost),
        "weights binary, bias double",
    )
    for weights, bias in model_df.collect():
        return TextClassifier(np.frombuffer(weights, np.float32), bias)
    return TextClassifier(np.zeros(NUM_FEATURES, np.float32), 0.0)


def classify(documents: DataFrame, model: TextClassifier) -> DataFrame:
    """Add ``score`` and ``predicted`` class columns, replacing any with the same names."""
    scored_df = documents.withColumn(
        "score", model.score_column(documents.sparkSession)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_accepted(documents: DataFrame, model: TextClassifier) -> DataFrame:
    """Return the rows predicted as class 1, unchanged."""
    return documents.filter(model.score_column(documents.sparkSession) >= 0.5)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices as a flat array with per-text offsets."""
    words = TokenizedTexts(texts)
    char_classes = np.frombuffer(words.data.translate(_WORD_SHAPE_TABLE), np.uint8)
    shapes = np.zeros(len(words.starts), np.int64)
    for positions in (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    ):
        shapes = shapes << 8 | char_classes[positions]
    shapes[1:][
        (words.codes[1:] == words.codes[:-1]) & (np.diff(words.texts) == 0)
    ] = _REPEAT_MARKER

    def build_ngram_keys(hashes: np.ndarray) -> np.ndarray:
        ngrams_by_size = (words.grams(n, hashes) for n in (1, 2))
        return np.concatenate(
            [
                ngrams.texts * NUM_FEATURES + ngrams.prints % _FEATURES_PER_FAMILY
                for ngrams in ngrams_by_size
            ]
        )

    shape_keys, counts = np.unique(
        build_ngram_keys(ragged.mix64(shapes)), return_counts=True
    )
    n_indicators = _SHARE_STEPS * counts // words.counts[shape_keys // NUM_FEATURES]
    text_indices, indicators = np.divmod(
        ragged.concat_ranges(shape_keys, n_indicators), NUM_FEATURES
    )
    shape_feature_keys = (
        text_indices * NUM_FEATURES
        + _FEATURES_PER_FAMILY
        + indicators % _FEATURES_PER_FAMILY
    )
    distinct_keys = ragged.sorted_distinct(
        np.concatenate((build_ngram_keys(words.prints), shape_feature_keys))
    )
    offsets = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) * NUM_FEATURES)
    return (distinct_keys & (NUM_FEATURES - 1)).astype(np.int32), offsets


def _normalized_feature_values(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return indicator values, L2-normalized per text and feature family (word or shape)."""
    group_ids = 2 * ragged.parent_indices(np.diff(offsets)) + (
        features >= _FEATURES_PER_FAMILY
    )
    return (np.maximum(np.bincount(group_ids), 1) ** -0.5).astype(np.float32)[group_ids]


def _build_examples(chunk: pa.RecordBatch) -> list:
    features, offsets = _extract_features(chunk["text"])
    return [
        chunk["doc_id"],
        chunk["label"],
        np.diff(offsets),
        slice_buffer(features, 4 * offsets),
    ]


def _fit_weights(examples: pa.Table, cost: float) -> list:
    sorted_examples = examples.sort_by([("doc_id", "ascending"), ("n", "ascending")])
    labels = sorted_examples["label"].to_numpy()
    if labels.min() == labels.max():
        return [[bytes(4 * NUM_FEATURES)], [2.0 * labels[0] - 1]]
    feature_sets = [
        np.frombuffer(blob.as_buffer(), np.int32)
        for blob in sorted_examples["features"]
    ]

    counts = np.zeros((2, NUM_FEATURES), np.float32)
    for label, features in zip(labels, feature_sets):
        counts[label, features] += 1
    # Smoothing in proportion to class size gives unseen n-grams a ratio of exactly 1.
    rates = counts / np.bincount(labels).astype(np.float32)[:, None] + 2 / len(labels)
    log_ratios = np.log(rates[1] / rates[0])

    sparse_rows = [
        (
            indices,
            log_ratios[indices]
            * _normalized_feature_values(indices, np.array([0, len(indices)])),
        )
        for indices in feature_sets
    ]
    weights, bias = fit_linear_svm(sparse_rows, 2 * labels - 1, NUM_FEATURES, cost)
    return [[(weights * log_ratios).astype(np.float32).tobytes()], [bias]]
