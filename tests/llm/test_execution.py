"""Test the shared utilities: word tokenization, packed postings, salting and bounded fetches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents_df, split_into_words
from tripmart.llm import execution
from tripmart.llm.postings import PostingExchange, Postings, pack, unpack
from tripmart.llm.words import TokenizedTexts

int64s = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x1caAÉ\x00", max_size=12), max_size=6))
def test_tokenizes_sliced_arrow_array(texts):
    tokenized = TokenizedTexts(
        pa.array(["cut off", *texts], pa.string())[1:], lower=True
    )
    decoded_words = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.codes).to_pylist()
    ]
    actual = [
        decoded_words[start:end]
        for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]
    assert actual == [split_into_words(text, lower=True) for text in texts]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), int64s, int64s), min_size=1))
def test_pack_unpack_round_trips_full_int64_range(rows):
    packed = pa.table(pack(*np.array(rows).T), names=["bucket", "prints", "docs"])
    assert sorted(zip(*unpack(packed))) == sorted(row[1:] for row in rows)


def test_hot_key_is_salted_and_resolved_correctly(spark):
    def build_postings(chunk):
        tokenized = TokenizedTexts(chunk["text"])
        return Postings(
            tokenized.prints,
            chunk["doc_id"].to_numpy()[tokenized.texts],
            0 * tokenized.prints,
        )

    def summarize_bucket(postings, term_stats):
        return [
            [len(postings.docs)],
            [int((term_stats.earlier_docs < postings.docs).sum())],
        ]

    exchange = PostingExchange(
        make_documents_df(spark, dict.fromkeys(range(8000), "same")), build_postings
    )
    bucket_sizes, repeat_counts = zip(
        *exchange.resolve(summarize_bucket, "size long, later long").collect()
    )
    assert max(bucket_sizes) < 2 * 8000 / exchange.buckets
    assert (sum(bucket_sizes), sum(repeat_counts)) == (8000, 7999)


def test_top_k_and_deterministic_sample_match_full_sort(spark):
    df = spark.range(5000).selectExpr("id", "id * id % 997 + 1 AS n")
    top_k = execution.most_frequent(df, 700, ties="id")
    assert top_k["id"].to_pylist() == [
        row.id for row in df.orderBy(F.desc("n"), "id").head(700)
    ]
    sampled_rows = execution.deterministic_sample(df, 30, "id").collect()
    assert sampled_rows == df.orderBy(F.xxhash64("id")).head(30)


def test_broadcast_size_check_includes_nested_values(spark):
    def make_nested_df(length):
        return spark.range(40).selectExpr(
            f"array(struct(repeat('x', {length}))) AS nested"
        )

    assert execution.fits_broadcast(make_nested_df(10))
    assert not execution.fits_broadcast(make_nested_df(1 << 20))
