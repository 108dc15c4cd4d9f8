"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    make_documents_df,
    random_words,
    with_shuffled_ids,
    split_into_words,
)
from tripmart.llm import prefixes, queries
from tripmart.llm.components import connected_components
from tripmart.llm.jaccard import JaccardJoin, drop_near_duplicates


def shingle_sets(texts, width=5):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return frozenset(tuple(words[start : start + width]) for start in starts)

    return {
        doc_id: build_shingles(split_into_words(text, lower=True))
        for doc_id, text in texts.items()
    }


def brute_force_similar_pairs(doc_shingles, percent=75):
    return {
        (left, right): overlap
        for left, right in combinations(sorted(doc_shingles), 2)
        if 100 * min(sizes := (len(doc_shingles[left]), len(doc_shingles[right])))
        >= percent * max(sizes)
        and (overlap := len(doc_shingles[left] & doc_shingles[right]))
        and 100 * overlap >= percent * (sum(sizes) - overlap)
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for left, right in unmerged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def assert_components(result, doc_shingles, edges):
    roots = find_component_roots(doc_shingles, edges)
    actual = {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_doc_id(result).items()
    }
    assert actual == {
        doc_id: (len(shingles), roots[doc_id])
        for doc_id, shingles in doc_shingles.items()
    }


@pytest.fixture(scope="module")
def families():
    """Near duplicates on both sides of the threshold, an edit chain, templated texts and exact copies."""
    rng = random.Random(1)
    base = random_words(rng, 120)
    template = random_words(rng, 80)
    chain = [random_words(rng, 90)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(150)]
        + chain
        + [base] * 40
    )
    texts += [template + random_words(rng, rng.randrange(8, 30)) for _ in range(60)]
    texts += [random_words(rng, rng.randrange(1, 14), vocabulary=2) for _ in range(150)]
    return with_shuffled_ids(rng, texts) | EDGE_CASE_TEXTS


def test_components_and_pairs_are_exact_when_candidate_groups_are_split(
    spark, families, either_join
):
    doc_shingles = shingle_sets(families)
    edges = brute_force_similar_pairs(doc_shingles)
    join = JaccardJoin(make_documents_df(spark, families), block_sets=16)
    assert_components(join.components(), doc_shingles, edges)

    classes = {
        doc_id: row.class_id
        for doc_id, row in collect_by_doc_id(join.classes()).items()
    }
    assert classes == {
        doc_id: (
            min(
                other_id
                for other_id in doc_shingles
                if doc_shingles[other_id] == shingles
            )
            if shingles
            else doc_id
        )
        for doc_id, shingles in doc_shingles.items()
    }
    expected_class_pairs = [
        (*pair, overlap)
        for pair, overlap in edges.items()
        if set(pair) <= {*classes.values()}
    ]
    assert sorted(row[:3] for row in join.pairs().collect()) == expected_class_pairs


@pytest.mark.parametrize(("width", "percent"), [(1, 100), (3, 40)])
def test_custom_shingle_widths_and_thresholds(spark, families, width, percent):
    doc_shingles = shingle_sets(families, width)
    result = JaccardJoin(
        make_documents_df(spark, families), width, percent
    ).components()
    assert_components(
        result, doc_shingles, brute_force_similar_pairs(doc_shingles, percent)
    )


def test_pages_matching_only_a_short_page_are_grouped_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(11)
    page = random_words(rng, 150)

    def with_random_suffix(length):
        return page[:-length] + random_words(rng, length, vocabulary=10**9)

    close_variants, distant_variants = (
        [with_random_suffix(length) for _ in range(160)] for length in (2, 25)
    )
    corpus = with_shuffled_ids(
        rng, [page, page[:135], *close_variants, *distant_variants]
    )
    tile_counts = []
    original_join_tiles = JaccardJoin._join_tiles

    def spy_join_tiles(join, assignments_df, *args):
        tile_counts.append(
            assignments_df.select("circle", "low_block", "high_block")
            .distinct()
            .count()
        )
        return original_join_tiles(join, assignments_df, *args)

    monkeypatch.setattr(JaccardJoin, "_join_tiles", spy_join_tiles)
    doc_shingles = shingle_sets(corpus)
    result = JaccardJoin(make_documents_df(spark, corpus), block_sets=8).components()
    assert_components(result, doc_shingles, brute_force_similar_pairs(doc_shingles))
    assert tile_counts[1] <= 2 * tile_counts[0]


def test_query_on_typical_documents(spark, typical_data, typical_texts):
    doc_shingles = shingle_sets(typical_texts)
    assert_components(
        queries.near_duplicate_groups(spark, typical_data),
        doc_shingles,
        brute_force_similar_pairs(doc_shingles),
    )


def test_keeps_one_row_per_duplicate_group(spark):
    # A Jaccard similarity of 3/4 is exactly at the threshold; 3/5 is below it.
    rows = [
        (3, "a b c d e f g"),
        (2, "A B c d e f g h"),
        (2, "A B c d e f g h"),
        (None, "lost"),
    ]
    rows += [
        (4, "p q r s t u v"),
        (5, "p q r s t u v w x"),
        (6, None),
        (7, None),
        (7, ""),
    ]
    documents = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5, 6, 7]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_prefix_extends_only_while_next_token_is_rare():
    rare_token_freqs = np.full(100, 3)
    assert (
        prefixes.choose_prefix_match_count(rare_token_freqs, shortest=26)
        == prefixes.MAX_MATCHES
    )
    assert (
        prefixes.choose_prefix_match_count(
            np.where(np.arange(100) < 28, 3, 10_000), shortest=26
        )
        == 3
    )
    assert (
        prefixes.choose_prefix_match_count(
            np.where(np.arange(100) < 26, 3, 10_000), shortest=26
        )
        == 1
    )


def test_long_shuffled_path_is_one_component(spark):
    nodes = random.Random(2).sample(range(300), 300)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    assert dict(connected_components(edges).collect()) == dict.fromkeys(
        range(1, 300), 0
    )
