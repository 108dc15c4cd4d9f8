"""Tests for passage deduplication against a brute-force n-gram implementation."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    make_documents_df,
    random_words,
    with_shuffled_ids,
    split_into_words,
)
from tripmart.llm import queries
from tripmart.llm.automaton import SuffixAutomaton, build_automaton
from tripmart.llm.substrings import remove_repeated_passages

short_word_lists = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def expected_remaining_words(texts, width=13):
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words = split_into_words(texts[doc_id])
        ngrams = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        removed_positions = {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(width)
        }
        remaining_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        seen.update(ngrams)
    return remaining_words


@given(st.lists(short_word_lists, max_size=4), short_word_lists, st.integers(0, 4))
def test_matching_statistics_use_only_earlier_documents(passages, words, doc_id):
    earlier_text = b"|".join(map(b"".join, passages[:doc_id]))
    expected = [
        max(n for n in range(end + 1) if b"".join(words[end - n : end]) in earlier_text)
        for end in range(1, len(words) + 1)
    ]
    automaton = SuffixAutomaton(build_automaton(enumerate(passages)))
    assert automaton.matching_statistics(words, doc_id) == expected


@pytest.mark.parametrize("width", [13, 70])
def test_passage_removal_matches_brute_force(spark, either_join, width):
    rng = random.Random(3)
    source_words = random_words(rng, 9000)
    boilerplate = random_words(rng, 75)
    texts = [source_words, apply_random_edits(rng, source_words, 200), ["echo"] * 80]
    for _ in range(120):
        start = rng.randrange(len(source_words))
        excerpt = source_words[start : start + rng.choice([12, 13, 14, 64, 77, 300])]
        texts.append(
            random_words(rng, rng.randrange(90))
            + excerpt
            + boilerplate[: rng.randrange(10, 76)]
        )
    texts += [random_words(rng, 150, vocabulary=2) for _ in range(30)]
    corpus = with_shuffled_ids(rng, texts) | EDGE_CASE_TEXTS

    actual = collect_by_doc_id(
        remove_repeated_passages(
            make_documents_df(spark, corpus), width, shard_words=1000
        )
    )
    assert {
        doc_id: split_into_words(row.text) for doc_id, row in actual.items()
    } == expected_remaining_words(corpus, width)
    for doc_id, row in actual.items():
        assert row.n_words == len(split_into_words(corpus[doc_id]))
        assert row.n_removed == row.n_words - len(split_into_words(row.text))


def test_preserves_whitespace_and_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (None, "x y z"),
        (2, " x\ty\n\na  b c\nz\n"),
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, rows), min_words=3)
    )
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        1: "a b c a b c",
        2: " x\ty\n\nz\n",
    }
    assert actual[2].removed == [(2, 5)]


def test_query_on_typical_documents(spark, typical_data, typical_texts):
    expected = {
        doc_id: (
            doc_id,
            n_words,
            n_words - len(remaining),
            hashlib.sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, remaining in expected_remaining_words(typical_texts).items()
        for n_words in [len(split_into_words(typical_texts[doc_id]))]
    }
    assert collect_by_doc_id(queries.repeated_passages(spark, typical_data)) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_corpus_without_ngrams(spark, rows):
    result_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert sorted((row.doc_id, row.text) for row in result_df.collect()) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
