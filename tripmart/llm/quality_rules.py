"""Document quality filtering on text statistics, using two fixed rules and isolation forests.

Instead of a hand-tuned limit for each statistic, the forests learn the corpus distribution, and
labelled documents calibrate the anomaly thresholds. Texts are read once and never shuffled.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import ragged
from tripmart.llm.execution import (
    map_chunks,
    resolve_labels,
    deterministic_sample,
    materialize,
    select_texts,
)
from tripmart.llm.isolation import IsolationForest
from tripmart.llm.words import WHITESPACE, TokenizedTexts, byte_mask

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# Each tree is fit on a small subsample of the corpus, as the algorithm prescribes: in a large
# sample, similar anomalies would mask each other.
TREES, TREE_POINTS = 128, 64
# Anomaly score at or above which a document is rejected, unless both classes have labels.
DEFAULT_THRESHOLD = 0.6

_SCORE_STEPS = 10_000
_PRIOR_WORDS = 30
_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
_CHARACTER_COUNTS = {
    "word_chars": bytes(range(256)).translate(None, WHITESPACE + _UTF8_CONTINUATION),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
# Each group has its own forest and threshold, since an anomaly in one may be harmless.
STATISTIC_GROUPS = {
    "spelling": tuple(_CHARACTER_COUNTS),
    "repetition": ("n_dup_lines", "n_repeat_words"),
}
STATISTICS = (*STATISTIC_GROUPS["spelling"], *STATISTIC_GROUPS["repetition"])


def compute_rule_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the :data:`STATISTICS` per row; counts are 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by 5-grams that occur more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", "n_words", *STATISTICS))
    return map_chunks(select_texts(documents), _compute_chunk_statistics, schema)


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return :func:`compute_rule_statistics` plus ``base_failed``, ``<group>_anomaly`` and ``kept``.

    A row fails the fixed rules if it has too few words (including null and empty texts) or too many
    repeated words. Any other row is kept if every anomaly score is below its threshold, chosen to
    minimise errors over all ``labels``, given as ``(doc_id, label)`` with 1 for a good document.
    Rows with a null or duplicate id are evaluated like any other.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    stats = materialize(
        compute_rule_statistics(documents).withColumn("base_failed", base_failed)
    )
    passed = stats.filter(~F.col("base_failed"))
    scores = {
        f"{group}_anomaly": _fit_anomaly_score(passed, names)
        for group, names in STATISTIC_GROUPS.items()
    }
    scored = materialize(stats.withColumns(scores))

    keep_condition = ~F.col("base_failed")
    for score_col in scores:
        threshold = (
            DEFAULT_THRESHOLD
            if labels is None
            else _calibrate_threshold(scored, score_col, labels)
        )
        keep_condition &= F.col(score_col) < threshold
    return scored.withColumn("kept", keep_condition)


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> list:
    words = TokenizedTexts(chunk["text"])
    char_counts = [
        ragged.segment_sums(byte_mask(words.data, char_class), words.byte_bounds)
        for char_class in _CHARACTER_COUNTS.values()
    ]
    dup_line_counts = []
    for start, end in zip(words.byte_bounds[:-1], words.byte_bounds[1:]):
        lines = list(filter(bytes.strip, words.data[start:end].split(b"\n")))
        dup_line_counts.append(len(lines) - len(set(lines)))

    fingerprints, rows, positions = words.grams(REPEAT_WINDOW)
    repeat_starts = (words.bounds[rows] + positions)[
        ragged.duplicate_mask(fingerprints, rows, first_too=True)
    ]
    is_repeated = np.zeros(words.bounds[-1], bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    repeat_counts = ragged.segment_sums(is_repeated, words.bounds)
    return [chunk["doc_id"], words.counts, *char_counts, dup_line_counts, repeat_counts]


def _fit_anomaly_score(stats: DataFrame, feature_cols: tuple[str, ...]) -> Column:
    """Fit an isolation forest on per-word rates, smoothed towards the median for short texts."""
    n_words = F.col("n_words")
    n_features = len(feature_cols)
    medians = stats.agg(
        *(F.percentile_approx(F.col(c) / n_words, 0.5) for c in feature_cols)
    )
    rates = F.array(
        *(
            (F.col(name) + _PRIOR_WORDS * (median or 0.0)) / (n_words + _PRIOR_WORDS)
            for name, median in zip(feature_cols, medians.first())
        )
    )
    sample = deterministic_sample(stats, TREES * TREE_POINTS, *stats.columns)
    features = np.array([row[0] for row in sample.select(rates).collect()]).reshape(
        -1, n_features
    )
    forest = IsolationForest(features, TREES, TREE_POINTS)

    def score(rows):
        return pa.array(
            forest.scores(rows.flatten().to_numpy().reshape(-1, n_features))
        )

    return F.arrow_udf(score, "double")(rates)


def _calibrate_threshold(scored: DataFrame, score_col: str, labels: DataFrame) -> float:
    """Return the median of the minimum-error thresholds, using a histogram of all labelled rows."""
    score_bin = F.floor(F.col(score_col) * _SCORE_STEPS).alias("step")
    binned = scored.filter(~F.col("base_failed")).groupBy("doc_id", score_bin).count()
    label_counts = (
        binned.join(resolve_labels(labels), "doc_id")
        .groupBy("label", "step")
        .sum("count")
    )
    histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for label, bin_index, count in label_counts.collect():
        histogram[label, bin_index] = count
    if not histogram.any(axis=1).all():
        return DEFAULT_THRESHOLD
    false_positives, true_positives = map(ragged.bounds_of, histogram)
    errors = false_positives - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
