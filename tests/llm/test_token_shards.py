"""Tests for token shards: permutation, encoding and a lossless write/read round trip."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_words
from tripmart.llm import token_shards
from tripmart.llm.feistel import FeistelPermutation
from tripmart.llm.token_shards import read_sequences, write_training_shards
from tripmart.llm.tokenizer import Tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="module")
def encoding(tokenizer):
    return tokenizer.encoding()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert permutation.backward(slots).tolist() == list(range(size))


def test_permutation_is_keyed_uncorrelated_and_needs_no_lookup_table():
    indices = np.arange(5000)
    slots_a, slots_b = (
        FeistelPermutation(10**15, key).forward(indices) for key in "ab"
    )
    assert slots_a.max() < 10**15 and not (slots_a == slots_b).any()
    assert abs(np.corrcoef(indices, slots_a)[0, 1]) < 0.05


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.none() | st.text(" \n\t\u00a0'sdla!é1.\U0001f600", max_size=25), max_size=5
    )
)
def test_piecewise_encoding_matches_reference_encoding(tokenizer, encoding, texts):
    packed = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, tokenizer.dtype).tolist() for ids in packed] == [
        [*encoding.encode_ordinary(text or ""), tokenizer.end_of_text] for text in texts
    ]


def test_round_trip_and_resume_from_slot(
    spark, tmp_path, monkeypatch, tokenizer, encoding
):
    monkeypatch.setattr(token_shards, "PART_BYTES", 20_000)
    monkeypatch.setattr(token_shards, "_PARTS_PER_STRIPE", 4)
    rng = random.Random(4)
    rows = [(n, " ".join(random_words(rng, rng.randrange(200)))) for n in range(100)]
    rows += [*EDGE_CASE_TEXTS.items(), (None, "<|endoftext|> is plain text"), rows[0]]
    output_dir = str(tmp_path / "token shards")
    index_df = write_training_shards(
        make_documents_df(spark, rows), output_dir, tokenizer, "k", 256, 64, waves=2
    )

    entries = index_df.orderBy("slot").collect()
    sequences = list(read_sequences(output_dir))
    assert [entry[:3] for entry in entries] == [
        (slot, slot // 64, slot % 64 * 512) for slot in range(len(sequences))
    ]
    assert [e.sha256 for e in entries] == [
        hashlib.sha256(ids).hexdigest() for ids in sequences
    ]
    assert np.array_equal(
        list(read_sequences(output_dir, first_slot=130)), sequences[130:]
    )

    slots = FeistelPermutation(len(entries), "k").forward(np.arange(len(entries)))
    token_stream = np.concatenate(
        [sequences[slot][: entries[slot].n_tokens] for slot in slots]
    )
    encoded_docs = np.split(
        token_stream, np.flatnonzero(token_stream == tokenizer.end_of_text) + 1
    )[:-1]
    decoded = Counter(encoding.decode(tokens[:-1].tolist()) for tokens in encoded_docs)
    assert decoded == Counter(text or "" for _, text in rows)
    assert {doc_id for entry in entries for doc_id in entry.doc_ids} == dict(
        rows
    ).keys()


def test_files_do_not_depend_on_partitioning(spark, tmp_path, tokenizer):
    docs_df = make_documents_df(spark, {n: f"document number {n}" for n in range(200)})
    for name, df in {"a": docs_df, "b": docs_df.repartition(5)}.items():
        write_training_shards(df, str(tmp_path / name), tokenizer, sequence_length=16)
    assert np.array_equal(
        *(list(read_sequences(str(tmp_path / name))) for name in "ab")
    )


def test_handles_empty_table_and_rejects_existing_output(spark, tmp_path, tokenizer):
    assert (
        write_training_shards(
            make_documents_df(spark, []), str(tmp_path), tokenizer
        ).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_training_shards(make_documents_df(spark, []), str(tmp_path), tokenizer)
