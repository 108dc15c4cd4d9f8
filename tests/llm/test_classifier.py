"""Test the quality classifier on held-out labels and its solver against the primal objective."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df
from tripmart.llm import queries
from tripmart.llm.classifier import classify, fit_classifier, keep_accepted
from tripmart.llm.svm import fit_linear_svm


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_svm_approximately_minimizes_hinge_objective():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(200, 4))
    labels = np.sign(points @ [2, -1, 0, 0] + 0.5 + rng.normal(size=200))
    weights, bias = fit_linear_svm(
        [(np.arange(4), point) for point in points], labels, 4, cost=0.1
    )

    def objective(params):
        losses = np.maximum(1 - labels * (points @ params[:4] + params[4]), 0)
        return params @ params / 2 + 0.1 * losses.sum()

    fitted_params = np.append(weights, bias)
    perturbed_params = fitted_params + rng.normal(scale=0.1, size=(2000, 5))
    assert objective(fitted_params) < 1.01 * min(map(objective, perturbed_params))


def test_held_out_recall_is_high_for_both_classes(spark, typical_data, typical_texts):
    scored = collect_by_doc_id(queries.quality_scores(spark, typical_data))
    assert scored.keys() == typical_texts.keys()
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)

    labels = spark.read.parquet(f"{typical_data}/labels.parquet").collect()
    for quality in (0, 1):
        rows = [scored[label.doc_id] for label in labels if label.quality == quality]
        assert (
            np.mean([row.predicted == quality for row in rows if row.held_out]) > 0.93
        )


def test_handles_edge_case_rows_and_labels(spark):
    # The spam text is synthetic.
    rows = [
        (n, f"plain words number {n} here" if n % 2 else f"BUY!! {n}$$$")
        for n in range(40)
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    documents = make_documents_df(
        spark, [*rows, rows[3], (None, "plain words here"), *EDGE_CASE_TEXTS.items()]
    )
    model = fit_classifier(documents, make_labels_df(spark, labels))

    scored = classify(documents, model).collect()
    assert len(scored) == documents.count() and all(
        0 <= row.score <= 1 for row in scored
    )
    assert all(
        row.predicted == row.doc_id % 2 for row in scored if row.doc_id in range(40)
    )
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1

    accepted_rows = keep_accepted(documents, model).collect()
    assert len(accepted_rows) == sum(row.predicted for row in scored)
    assert {row.score for row in accepted_rows} == {"own"}


def test_duplicate_rows_do_not_dominate_training_sample(spark):
    # The spam text is synthetic.
    rows = [(1, "plain words here"), (2, "BUY!! $$$")]
    labels = make_labels_df(spark, [(1, 1), (2, 0)])
    model = fit_classifier(
        make_documents_df(spark, rows * 500), labels, max_indicators=2000
    )
    clean_score, spam_score = model.scores(pa.array([text for _, text in rows]))
    assert clean_score > 0.5 > spam_score


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 0.9), ([(1, 0)], 0.1)]
)
def test_too_few_labels(spark, labels, score):
    model = fit_classifier(
        make_documents_df(spark, {1: "text"}), make_labels_df(spark, labels)
    )
    assert model.scores(pa.array(["text", None])) == pytest.approx(
        [score] * 2, abs=0.01
    )
    assert classify(make_documents_df(spark, []), model).count() == 0
