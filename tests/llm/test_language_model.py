"""Tests for the class-based language model: clustering, probabilities and held-out gain."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    split_into_words,
)
from tripmart.llm import queries, word_classes
from tripmart.llm.language_model import fit_class_model, score_texts


@pytest.fixture(scope="module")
def sentences():
    """Return synthetic sentences that cycle through four word categories in a fixed order."""
    rng = random.Random(9)
    texts = (
        " ".join(
            f"{category}{rng.randrange(50)}"
            for _ in range(rng.randrange(9))
            for category in "anvp"
        )
        for _ in range(600)
    )
    return dict(enumerate(texts)) | {600: "once twice TWICE"}


@pytest.fixture(scope="module")
def model(spark, sentences):
    return fit_class_model(make_documents_df(spark, sentences), 8, head_words=201)


def test_classes_do_not_mix_word_categories(model):
    class_categories = {
        (class_id, word[:1])
        for class_id, word in zip(model.classes, model.head.words.tolist())
    }
    class_ids = [class_id for class_id, _ in class_categories if class_id < 8]
    assert len(class_ids) == len(set(class_ids))


def test_scores_match_reference_implementation(spark, sentences, model):
    counts = Counter(
        word
        for text in sentences.values()
        for word in split_into_words(text, lower=True)
    )
    classes = dict(
        zip(map(bytes.decode, model.head.words.tolist()[:200]), model.classes)
    )
    class_totals = Counter({8: 2})
    transition_counts = np.zeros((10, 10))
    for word, count in counts.items():
        class_totals[classes.get(word, 8)] += count

    def get_transition_indices(words):
        class_ids = [9, *(classes.get(word, 8) for word in words), 9]
        return class_ids[:-1], class_ids[1:]

    for text in sentences.values():
        np.add.at(
            transition_counts,
            get_transition_indices(split_into_words(text, lower=True)),
            1,
        )
    assert np.array_equal(transition_counts, model.class_counts)
    assert model.transitions().sum(axis=1) == pytest.approx(1)

    texts = sentences | EDGE_CASE_TEXTS
    scored = collect_by_doc_id(score_texts(make_documents_df(spark, texts), model))
    for doc_id, text in texts.items():
        words = split_into_words(text, lower=True)
        emission_log_prob = sum(
            math.log10(counts.get(w, 2) / class_totals[classes.get(w, 8)])
            for w in words
        )
        transition_log_prob = np.log10(
            model.transitions()[get_transition_indices(words)]
        ).sum()
        assert scored[doc_id].score == pytest.approx(
            emission_log_prob + transition_log_prob
        )


def test_every_word_seen_five_times_is_clustered(spark):
    # Two synthetic word categories: one ends its text, and the other is followed by a rare word.
    texts = [
        text
        for n in range(22_500)
        for text in (f"x{n // 5}", f"y{n // 5} rare{n // 4}")
    ]
    model = fit_class_model(
        make_documents_df(spark, dict(enumerate(texts))), 8, head_words=99
    )
    assert model.class_counts[8].sum() == 22_500

    rows = model.vocabulary.filter("n = 5").collect()
    class_categories = {(model.classes[row.symbol], row.word[0]) for row in rows}
    assert len(rows) == 9000 and len(class_categories) == len(
        {class_id for class_id, _ in class_categories}
    )
    scored = collect_by_doc_id(
        score_texts(make_documents_df(spark, {1: "y999 rare1", 2: "x999 rare1"}), model)
    )
    assert scored[1].score > scored[2].score + 2


def test_scores_are_independent_of_head_and_shard_sizes(
    spark, sentences, model, monkeypatch
):
    monkeypatch.setattr(word_classes, "_SHARD_TOKENS", 30)
    small_head_model = fit_class_model(
        make_documents_df(spark, sentences), 8, head_words=3
    )
    assert np.array_equal(small_head_model.classes, model.classes)
    assert np.array_equal(small_head_model.class_counts, model.class_counts)
    docs_df = make_documents_df(spark, sentences | EDGE_CASE_TEXTS)
    assert collect_by_doc_id(
        score_texts(docs_df, small_head_model)
    ) == collect_by_doc_id(score_texts(docs_df, model))


def test_word_order_matters_and_every_row_is_scored(spark, model):
    rows = [(1, "a1 n2 v3 p4"), (1, "a1 n2 v3 p4"), (None, "p4 v3 n2 a1")]
    reversed_row, first, second = (
        score_texts(make_documents_df(spark, rows), model).orderBy("doc_id").collect()
    )
    assert first == second and reversed_row.perplexity > 100 * first.perplexity


def test_very_long_words_are_counted_exactly_and_frequent_words_skip_join(spark):
    common, rare, unseen = ("x" * 5000 + suffix for suffix in "abc")
    train_df = make_documents_df(
        spark, dict.fromkeys(range(30), common) | {30: f"{rare} short"}
    )
    model = fit_class_model(train_df, 2, head_words=1, sweeps=0)
    assert model.head.counts.tolist() == [30] and model.head.words.nbytes < 100

    row = score_texts(
        make_documents_df(spark, {1: f"{common.upper()} {rare} {unseen}"}), model
    ).first()
    assert row.n_known == 3
    assert row.unigram_score == pytest.approx(
        math.log10(31 * 2 * 1 * 32 / (63 + 4 + 1) ** 4)
    )


def test_empty_training_corpus(spark):
    empty_model = fit_class_model(make_documents_df(spark, []), sweeps=1)
    assert score_texts(make_documents_df(spark, []), empty_model).count() == 0
    row = score_texts(make_documents_df(spark, {1: "two words"}), empty_model).first()
    assert row[1:] == pytest.approx((3, 0, 3 * math.log10(0.5), 2, 0))


def test_query_outperforms_exact_unigram_baseline(spark, typical_data, typical_texts):
    tokens = {
        doc_id: [*split_into_words(text, lower=True), ""]
        for doc_id, text in typical_texts.items()
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()

    scored = collect_by_doc_id(queries.language_model_scores(spark, typical_data))
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert scored[doc_id][1:6] == (
            doc_id in held_out_ids,
            len(doc_tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
    assert (
        sum(scored[doc_id].score - scored[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )
