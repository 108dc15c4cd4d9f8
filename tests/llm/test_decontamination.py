"""Test retrieval against exhaustive BM25 scoring and leak detection on injected benchmark items."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_words,
)
from tripmart.llm import queries
from tripmart.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tripmart.llm.wand import K1, B, Bm25Index


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@pytest.mark.parametrize("threshold", [0.05, 0.31, 0.62, 0.93])
def test_pruned_search_matches_exhaustive_bm25(threshold):
    rng = np.random.default_rng(7)
    item_ids = np.repeat(np.arange(300), rng.integers(1, 30, 300))
    fingerprints = rng.zipf(1.3, len(item_ids)) % 400
    term_freqs = np.zeros((300, 400))
    np.add.at(term_freqs, (item_ids, fingerprints), 1)
    doc_freqs = (term_freqs > 0).sum(axis=0)
    lengths = term_freqs.sum(axis=1, keepdims=True)
    saturated_tf = (
        term_freqs
        * (K1 + 1)
        / (term_freqs + K1 * (1 - B + B * lengths / lengths.mean()))
    )
    impacts = np.log(1 + (300 - doc_freqs + 0.5) / (doc_freqs + 0.5)) * saturated_tf
    query_term_mask = (rng.random((150, 400)) < rng.random((150, 1)) ** 3) & (
        doc_freqs > 0
    )
    scores = query_term_mask @ (impacts / impacts.sum(axis=1, keepdims=True)).T

    index = Bm25Index(fingerprints, item_ids, 300)
    query_ids, terms = np.nonzero(query_term_mask)
    hits = sorted(index.search(query_ids, index.terms.get_indexer(terms), threshold))
    assert [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold)))
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


@pytest.mark.parametrize("index_bytes", [1 << 20, 4000])
def test_detects_injected_items_without_false_positives(spark, index_bytes):
    rng = random.Random(8)
    items = [random_words(rng, rng.randrange(18, 150)) for _ in range(20)]
    texts = dict(EDGE_CASE_TEXTS)
    expected = dict.fromkeys(EDGE_CASE_TEXTS, [])
    for item_id, words in enumerate(items):
        reworded = [
            "other" if pos % 12 == 11 else word for pos, word in enumerate(words)
        ]
        leaks = [
            words,
            [f"{word.upper()}," for word in words],
            reworded,
            words[: -len(words) // 3],
        ]
        for variant in (*leaks, rng.sample(words, len(words)), words[:5]):
            expected[len(texts)] = [item_id] if variant in leaks else []
            texts[len(texts)] = " ".join(
                random_words(rng, rng.randrange(900)) + variant + random_words(rng, 9)
            )

    items = benchmark(spark, [*map(" ".join, items), None, "", "one"])
    leaks = find_leaks(
        make_documents_df(spark, texts), items, index_bytes=index_bytes
    ).collect()
    assert {
        doc_id: [row.item_id for row in leaks if row.doc_id == doc_id]
        for doc_id in texts
    } == expected

    clean_df = drop_contaminated(
        make_documents_df(spark, texts), items, index_bytes=index_bytes
    )
    assert collect_by_doc_id(clean_df).keys() == {
        doc_id for doc_id in texts if not expected[doc_id]
    }
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()


def test_13_gram_overlap_is_a_leak_regardless_of_item_length(spark):
    rng = random.Random(10)
    # Excerpt a synthetic item at every offset, including spans that cross the "Answer:" marker.
    item = (
        [f"q{pos}" for pos in range(200)]
        + ["Answer:"]
        + [f"a{pos}" for pos in range(99)]
    )
    excerpts = [item[pos : pos + length] for length in (13, 12) for pos in range(288)]
    texts = [
        " ".join(random_words(rng, rng.randrange(900)) + excerpt + random_words(rng, 9))
        for excerpt in excerpts
    ]
    documents = make_documents_df(spark, dict(enumerate(texts)))
    items = benchmark(spark, [" ".join(item)] * 2)

    leaks = find_leaks(documents, items).collect()
    expected = [(doc_id, item_id) for doc_id in range(288) for item_id in (0, 1)]
    assert sorted((row.doc_id, row.item_id) for row in leaks) == expected
    assert [row.score for row in leaks if row.doc_id == 0] == pytest.approx(
        [12 / 297] * 2
    )
    assert collect_by_doc_id(drop_contaminated(documents, items)).keys() == set(
        range(288, 576)
    )


def test_question_and_answer_are_scored_separately(spark):
    question = "which river runs through the old town of our made up example"
    answer = "the slow brown river of nowhere"
    documents = make_documents_df(
        spark, {1: f"Q: {question}? {answer}.", 2: question, 3: answer}
    )
    question_answer_df = spark.createDataFrame(
        [(0, question, answer)], ["item_id", "question", "answer"]
    )
    for items in (
        question_answer_df,
        benchmark(spark, [f"{question}\nAnswer: {answer}"]),
    ):
        flags = collect_by_doc_id(flag_contaminated(documents, items))
        assert flags == {
            1: (1, True, [0], 1, 1),
            2: (2, True, [0], 1, 0),
            3: (3, False, [], 0, 0),
        }


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark, either_join):
    item = "one two three four five six seven eight nine"
    documents = make_documents_df(
        spark, [(1, "clean"), (None, None), (1, item), (1, item), (None, item)]
    )
    clean_df = drop_contaminated(documents, benchmark(spark, [item]))
    assert set(clean_df.collect()) == set(documents.head(2))
    flags = flag_contaminated(documents, benchmark(spark, [item])).orderBy(
        "doc_id", "contaminated"
    )
    assert [row.contaminated for row in flags.collect()] == [
        False,
        True,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], ["a b"]), ([(1, "a")], []), ([(1, "a")], [None])]
)
def test_empty_inputs(spark, rows, items):
    assert drop_contaminated(
        make_documents_df(spark, rows), benchmark(spark, items)
    ).count() == len(rows)


def test_query_on_typical_documents(spark, typical_data, typical_texts):
    items = spark.read.parquet(f"{typical_data}/benchmark.parquet").collect()
    flags = collect_by_doc_id(queries.benchmark_leaks(spark, typical_data))
    for doc_id, text in typical_texts.items():
        assert {item.item_id for item in items if item.text in text} <= {
            *flags[doc_id].item_ids
        }
    assert 0 < sum(row.contaminated for row in flags.values()) < 0.04 * len(flags)
