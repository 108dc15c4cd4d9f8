"""Tests for rule statistics against plain Python and isolation forests against held-out labels."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    split_into_words,
)
from tripmart.llm import queries
from tripmart.llm.isolation import IsolationForest
from tripmart.llm.quality_rules import apply_quality_rules

COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()


def expected_statistics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_for_edge_case_rows(spark):
    boundary_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    rows = [(1, "a\n\n \na\na \na\r\n \n<é>#"), (2, boundary_text), (2, boundary_text)]
    rows += [(None, boundary_text.replace("39 ", "")), *EDGE_CASE_TEXTS.items()]
    result_df = apply_quality_rules(make_documents_df(spark, rows))
    actual = Counter(map(tuple, result_df.select("doc_id", *COLUMNS).collect()))
    assert actual == Counter(
        (doc_id, *expected_statistics(text)) for doc_id, text in rows
    )
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_outliers_have_high_anomaly_scores():
    points = np.random.default_rng(10).normal(size=(2000, 3))
    forest = IsolationForest(points, 100, 128)
    assert forest.scores(np.array([[6.0, -6, 0]]))[0] > np.quantile(
        forest.scores(points), 0.99
    )
    assert IsolationForest(np.ones((9, 3)), 5, 128).scores(points[:1]) == pytest.approx(
        0.5
    )


def test_thresholds_generalize_to_held_out_labels(spark, typical_data, documents):
    labels_df = spark.read.parquet(f"{typical_data}/labels.parquet")
    labels_df = labels_df.selectExpr("doc_id", "quality AS label")
    result_df = apply_quality_rules(documents, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = result_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        held_out_df.selectExpr("label", "int(kept)")
        .groupBy("label")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.25


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_usable_training_data(spark, rows):
    labels_df = spark.createDataFrame([(1, None)], "doc_id long, label int")
    assert [
        row.kept
        for row in apply_quality_rules(
            make_documents_df(spark, rows), labels_df
        ).collect()
    ] == [False] * len(rows)


def test_query_on_typical_documents(spark, typical_data, typical_texts):
    actual = collect_by_doc_id(queries.quality_verdicts(spark, typical_data))
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        doc_id: expected_statistics(text) for doc_id, text in typical_texts.items()
    }
