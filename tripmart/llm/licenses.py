"""Detect license notices, including reworded ones, with a containment join against templates.

The join tokens are word bigrams, ordered by corpus frequency. For each template, a text is split
into blocks of two to four times the template's length with 50% overlap, so any occurrence of the
template falls entirely within some block. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import ragged
from tripmart.llm.containment import ContainmentIndex
from tripmart.llm.execution import map_chunks, select_texts
from tripmart.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from tripmart.llm.words import NON_ALPHANUMERIC, NGrams, TokenizedTexts

# Limits the size of the template broadcast. The full texts of all common licenses fit within it.
MAX_TEMPLATE_WORDS = 1_000_000
_RESULT_SCHEMA = """doc_id long, n_words long, mentions array<struct<word: long, label: string>>,
    blocks array<struct<start: long, end: long, template: int, label: string,
        containment: double, best: boolean>>"""


class _Block(NamedTuple):
    start: int
    end: int
    template: int
    label: str
    containment: float


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    percent: int = 80,
) -> DataFrame:
    """Return ``(doc_id, n_words, mentions, blocks)`` per row, even for null or duplicate ids.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; a null
    text has none. ``mentions`` lists the start position of every match of ``phrases``. ``blocks``
    lists all word ranges containing at least ``percent`` of the bigrams of a ``(label, text)``
    template. A block is ``best`` unless an overlapping block has higher containment for a similar
    template, as happens among the GNU notices.
    """
    template_words = _words(pa.array([text for _, text in templates], pa.string()))
    phrase_words = _words(pa.array(list(phrases), pa.string()))
    if (
        not templates
        or (template_words.counts < 2).any()
        or (phrase_words.counts < 1).any()
    ):
        raise ValueError(
            "templates of two or more words are needed, and phrases of one or more"
        )
    if template_words.counts.sum() > MAX_TEMPLATE_WORDS or not 0 < percent <= 100:
        raise ValueError(
            f"at most {MAX_TEMPLATE_WORDS} template words, and percent from 1 to 100"
        )

    texts = select_texts(documents)
    token_order = _sort_tokens_by_frequency(
        texts, np.unique(template_words.grams(2).prints)
    )
    matcher = _Matcher(
        [label for label, _ in templates], template_words, token_order, percent
    )
    matcher_bc = documents.sparkSession.sparkContext.broadcast(matcher)
    patterns = list(
        zip(np.split(phrase_words.prints, phrase_words.bounds[1:-1]), phrases.values())
    )

    def scan_chunk(chunk: pa.RecordBatch) -> list:
        words = _words(chunk["text"])
        matches = _find_mentions(words, patterns), matcher_bc.value.blocks(words)
        return [chunk["doc_id"], words.counts, *matches]

    return map_chunks(texts, scan_chunk, _RESULT_SCHEMA)


class _Matcher:
    """Match texts against license templates, using one containment index per block size."""

    def __init__(
        self,
        labels: list[str],
        template_words: TokenizedTexts,
        token_order: pd.Index,
        percent: int,
    ):
        self._labels, self._order = labels, token_order
        ranks, bigram_template_ids, _ = _rank_bigrams(template_words, token_order)
        self._sets = [
            np.unique(segment)
            for segment in np.split(ranks, ragged.run_bounds(bigram_template_ids)[1:-1])
        ]
        strides = np.array(
            [1 << (n - 1).bit_length() for n in template_words.counts.tolist()]
        )
        self._indexes = []
        for stride in np.unique(strides).tolist():
            template_ids = np.flatnonzero(strides == stride).tolist()
            index = ContainmentIndex(
                [self._sets[i] for i in template_ids], len(token_order), percent
            )
            self._indexes.append((stride, template_ids, index))

    def blocks(self, words: TokenizedTexts) -> list[list[tuple]]:
        ranks, text_indices, positions = _rank_bigrams(words, self._order)
        n_texts = len(words.counts)
        blocks_by_text: list[list[_Block]] = [[] for _ in range(n_texts)]
        for stride, template_ids, index in self._indexes:
            block_indices = np.concatenate(
                (positions // stride, np.maximum(positions // stride - 1, 0))
            )
            matches = index.matches(
                block_indices * n_texts + np.tile(text_indices, 2), np.tile(ranks, 2)
            )
            for block_key, set_idx, overlap in zip(
                *(column.tolist() for column in matches)
            ):
                (block_idx, text_idx), template_id = (
                    divmod(block_key, n_texts),
                    template_ids[set_idx],
                )
                span = block_idx * stride, min(
                    (block_idx + 2) * stride, int(words.counts[text_idx])
                )
                containment = overlap / len(self._sets[template_id])
                blocks_by_text[text_idx].append(
                    _Block(*span, template_id, self._labels[template_id], containment)
                )
        return [self._judged(sorted(text_blocks)) for text_blocks in blocks_by_text]

    def _judged(self, blocks: list[_Block]) -> list[tuple]:
        suppressed, overlapping = set(), []
        for block in blocks:
            overlapping = [other for other in overlapping if other.end > block.start]
            for other in overlapping:
                if other.containment != block.containment and self._akin(other, block):
                    suppressed.add(min(other, block, key=lambda b: b.containment))
            overlapping.append(block)
        return [(*block, block not in suppressed) for block in blocks]

    def _akin(self, left: _Block, right: _Block) -> bool:
        sets = self._sets[left.template], self._sets[right.template]
        return 2 * len(np.intersect1d(*sets, assume_unique=True)) > min(map(len, sets))


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)


def _rank_bigrams(words: TokenizedTexts, token_order: pd.Index) -> NGrams:
    """Return the bigrams found in ``token_order``, replacing each fingerprint with its rank."""
    fingerprints, text_indices, positions = words.grams(2)
    ranks = token_order.get_indexer(fingerprints)
    return NGrams(*(column[ranks >= 0] for column in (ranks, text_indices, positions)))


def _sort_tokens_by_frequency(texts: DataFrame, tokens: np.ndarray) -> pd.Index:
    """Sort template tokens by ascending corpus frequency, ignoring others as they cannot match."""
    tokens_bc = texts.sparkSession.sparkContext.broadcast(pd.Index(tokens))

    def count_tokens(chunk: pa.RecordBatch) -> tuple:
        return np.unique(
            _rank_bigrams(_words(chunk["text"]), tokens_bc.value).prints,
            return_counts=True,
        )

    partial_counts = map_chunks(
        texts.select("text"), count_tokens, "token long, n long"
    )
    totals = partial_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.bincount(
        totals["token"].to_numpy(), totals["n"].to_numpy(), len(tokens)
    )
    return pd.Index(tokens[np.argsort(frequencies, kind="stable")])


def _find_mentions(
    words: TokenizedTexts, patterns: list[tuple[np.ndarray, str]]
) -> list[list[tuple]]:
    mentions_by_text: list[list[tuple]] = [[] for _ in words.counts]
    for pattern, label in patterns:
        starts = np.flatnonzero(words.prints == pattern[0])
        starts = starts[starts + len(pattern) <= words.bounds[words.texts[starts] + 1]]
        for offset, fingerprint in enumerate(pattern):
            starts = starts[words.prints[starts + offset] == fingerprint]
        for start, text_idx in zip(starts.tolist(), words.texts[starts].tolist()):
            mentions_by_text[text_idx].append(
                (start - int(words.bounds[text_idx]), label)
            )
    return [sorted(mentions) for mentions in mentions_by_text]
