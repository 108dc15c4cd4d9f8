"""Tests for license scanning against a brute-force comparison of all blocks and templates."""

import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    apply_random_edits,
    make_documents_df,
    random_words,
)
from tripmart.llm import queries
from tripmart.llm.containment import ContainmentIndex
from tripmart.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from tripmart.llm.licenses import scan_licenses

token_sets = st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=8)


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_mentions(words):
    return sorted(
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for phrase_words in [phrase.split()]
        for pos in range(len(words))
        if words[pos : pos + len(phrase_words)] == phrase_words
    )


def expected_blocks(words):
    matches = []
    for template_id, (label, template_text) in enumerate(LICENSE_TEMPLATES):
        template = extract_terms(template_text)
        template_bigrams = set(zip(template, template[1:]))
        stride = 2 ** (len(template) - 1).bit_length()
        for start in range(0, len(words), stride):
            block = words[start : start + 2 * stride + 1]
            overlap = len(template_bigrams.intersection(zip(block, block[1:])))
            if 100 * overlap >= 80 * len(template_bigrams):
                end = min(start + 2 * stride, len(words))
                matches.append(
                    (start, end, template_id, label, overlap / len(template_bigrams))
                )
    return sorted(matches)


@given(token_sets, token_sets, st.integers(1, 100))
def test_containment_index_matches_brute_force(templates, query_sets, min_percent):
    index = ContainmentIndex(
        [np.array(sorted(tokens)) for tokens in templates], 12, min_percent
    )
    members = np.array(
        [
            (set_id, token)
            for set_id, tokens in enumerate(query_sets)
            for token in tokens
        ]
    )
    assert sorted(zip(*index.matches(*members.T))) == [
        (set_id, template_id, len(tokens & template))
        for set_id, tokens in enumerate(query_sets)
        for template_id, template in enumerate(templates)
        if 100 * len(tokens & template) >= min_percent * len(template)
    ]


def test_finds_all_blocks_meeting_threshold(spark):
    rng = random.Random(6)
    texts = [
        " ".join(
            random_words(rng, rng.randrange(300))
            + apply_random_edits(rng, template_text.split(), n_edits)
            + ["end"]
        )
        for _, template_text in LICENSE_TEMPLATES
        for n_edits in (0, 2, 6)
    ]
    texts += [
        "CC-BY cc by, cc",
        "by MIT\nlicense; éMIT license",
        "the GNU General Public",
    ]
    corpus = dict(enumerate(texts)) | EDGE_CASE_TEXTS
    actual = collect_by_doc_id(scan_licenses(make_documents_df(spark, corpus)))
    for doc_id, text in corpus.items():
        words, row = extract_terms(text), actual[doc_id]
        assert (row.n_words, row.mentions) == (len(words), expected_mentions(words))
        assert [block[:5] for block in row.blocks] == expected_blocks(words)
    for template_id, (label, _) in enumerate(LICENSE_TEMPLATES):
        assert label in {
            block.label for block in actual[3 * template_id].blocks if block.best
        }


def test_marks_closest_license_as_best_and_preserves_all_rows(spark):
    lgpl_text = dict(LICENSE_TEMPLATES)["lgpl"]
    rows = scan_licenses(
        make_documents_df(spark, [(1, lgpl_text), (1, lgpl_text), (None, lgpl_text)])
    ).collect()
    assert [{block.label for block in row.blocks if block.best} for row in rows] == [
        {"lgpl"}
    ] * 3
    assert {block.label for block in rows[0].blocks} == {"agpl", "gpl", "lgpl"}


def test_empty_table(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_query_on_typical_documents(spark, typical_data, typical_texts):
    actual = collect_by_doc_id(queries.license_labels(spark, typical_data))
    for doc_id, text in typical_texts.items():
        words, row = extract_terms(text), actual[doc_id]
        mentions = expected_mentions(words)
        positions = [pos for pos, _ in mentions] or [None]
        labels = sorted({label for _, label in mentions})
        assert row[1:6] == (
            len(words),
            len(mentions),
            positions[0],
            positions[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert "cc-by,cc-by-nc" in {row.labels for row in actual.values()}
