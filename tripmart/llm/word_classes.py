"""Cluster words with the exchange algorithm to maximise the likelihood of a class bigram model.

The objective is that of Brown et al. (1992). As in Uszkoreit and Brants (2008), tasks reassign
disjoint blocks of words in parallel, each step updates only part of the vocabulary, and the class
counts are recomputed exactly between steps.

Bigrams are stored in balanced shards, keyed once by each of their words. Each step aggregates them
by word and neighbouring class. Only the class assignments, one byte per word, are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tripmart.llm import ragged
from tripmart.llm.execution import map_groups, map_sorted_groups, materialize

PARTIAL_BIGRAM_COUNTS_SCHEMA = "shard long, cells binary"

_BLOCK_WORDS = 64
_STEPS_PER_SWEEP = 2
# Words per band. A band is a batch of blocks whose reassignments are vectorized together.
_BAND_WORDS = 64 * _STEPS_PER_SWEEP * _BLOCK_WORDS
_SHARD_TOKENS = 1 << 20


def compute_shard_boundaries(symbols: list[int], token_counts: list[int]) -> np.ndarray:
    """Return keys that range-partition the bigrams evenly, splitting frequent words by neighbour.

    For each run of equally frequent symbols, the arguments give its length and total occurrences.
    """
    symbol_at = partial(
        np.interp, xp=ragged.bounds_of(token_counts), fp=ragged.bounds_of(symbols)
    )
    fractions, words = np.modf(
        symbol_at(np.arange(_SHARD_TOKENS, sum(token_counts), _SHARD_TOKENS))
    )
    return words.astype(np.int64) << 32 | symbol_at(
        fractions * sum(token_counts)
    ).astype(np.int64)


def count_bigrams_by_shard(
    first: np.ndarray, second: np.ndarray, boundaries: np.ndarray
) -> list:
    """Count bigrams per shard and return the columns of :data:`PARTIAL_BIGRAM_COUNTS_SCHEMA`.

    Even shards are keyed by the first word, and odd shards by the second.
    """
    shard_ids, partial_counts = [], []
    for is_reversed, (words, neighbours) in enumerate(
        ((first, second), (second, first))
    ):
        keys, freqs = np.unique(words << 32 | neighbours, return_counts=True)
        offsets = np.concatenate(([0], np.searchsorted(keys, boundaries), [len(keys)]))
        for partition in np.flatnonzero(np.diff(offsets)).tolist():
            shard_slice = slice(offsets[partition], offsets[partition + 1])
            shard_ids.append(2 * partition + is_reversed)
            partial_counts.append(_pack_cells(keys[shard_slice], freqs[shard_slice]))
    return [shard_ids, partial_counts]


def cluster_words(
    pieces: DataFrame, n_words: int, n_fixed: int, n_classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each symbol and the matrix of class bigram counts.

    ``pieces`` holds partial counts from :func:`count_bigrams_by_shard`. Symbols below ``n_words``
    are words, in descending order of frequency. The next ``n_fixed`` symbols each have a fixed
    singleton class, numbered from ``n_classes``. Every symbol must start as many bigrams as it
    ends. A step that does not improve the likelihood is rolled back.
    """
    sc = pieces.sparkSession.sparkContext
    shards_df = materialize(
        map_groups(pieces, "shard", _merge_partial_counts, PARTIAL_BIGRAM_COUNTS_SCHEMA)
    )

    size = n_classes + n_fixed
    class_ids = np.arange(size, dtype=np.min_scalar_type(size))
    initial_classes = np.resize(class_ids[:n_classes], n_words)
    classes_bc = sc.broadcast(np.concatenate((initial_classes, class_ids[n_classes:])))
    counts = _class_counts(shards_df, classes_bc, size)
    for step in range(sweeps * _STEPS_PER_SWEEP):
        step_kwargs = {
            "classes": classes_bc,
            "n_words": n_words,
            "turn": step % _STEPS_PER_SWEEP,
        }
        count_neighbours = partial(_neighbour_counts, size=size, **step_kwargs)
        bands_df = map_sorted_groups(
            shards_df, ["shard"], count_neighbours, "band long, cells binary"
        )
        bands_df = bands_df.repartition(sc.defaultParallelism, "band")
        run_exchange = partial(
            _run_exchange_step, counts=counts, n_classes=n_classes, **step_kwargs
        )
        updated_classes = classes_bc.value.copy()
        for start, class_bytes in map_groups(
            bands_df, "band", run_exchange, "start long, own binary"
        ).collect():
            band_classes = np.frombuffer(class_bytes, updated_classes.dtype)
            updated_classes[start : start + len(band_classes)] = band_classes

        proposed_bc = stale_bc = sc.broadcast(updated_classes)
        proposed_counts = _class_counts(shards_df, proposed_bc, size)
        if log_likelihood(proposed_counts) > log_likelihood(counts):
            stale_bc = classes_bc
            classes_bc = proposed_bc
            counts = proposed_counts
        stale_bc.unpersist()
    return classes_bc.value, counts


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return float(_xlogx(counts).sum() - 2 * _xlogx(counts.sum(axis=1)).sum())


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _pack_cells(keys: np.ndarray, freqs: np.ndarray) -> bytes:
    return ragged.pack(
        np.concatenate((keys[:1], keys[1:] - keys[:-1], freqs.astype(np.int64)))
    )


def _unpack_cells(cells: bytes) -> tuple[np.ndarray, np.ndarray]:
    key_deltas, freqs = ragged.unpack(cells).reshape(2, -1)
    return np.cumsum(key_deltas), freqs


def _merge_partial_counts(pieces: pa.Table) -> list:
    keys, freqs = map(
        np.concatenate, zip(*map(_unpack_cells, pieces["cells"].to_pylist()))
    )
    order = np.argsort(keys)
    offsets = ragged.run_bounds(keys[order])
    merged = _pack_cells(
        keys[order[offsets[:-1]]], ragged.segment_sums(freqs[order], offsets)
    )
    return [pieces["shard"][:1].to_pylist(), [merged]]


def _unpack_bigrams(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, freqs = _unpack_cells(shard["cells"])
    return keys >> 32, keys & 0xFFFFFFFF, freqs


def _class_counts(shards_df: DataFrame, classes: Broadcast, size: int) -> np.ndarray:
    def count_class_bigrams(run: Iterator[dict]) -> Iterator[tuple]:
        flat_counts = np.zeros(size**2)
        for words, neighbours, freqs in map(_unpack_bigrams, run):
            class_pairs = (
                classes.value[words].astype(np.int64) * size + classes.value[neighbours]
            )
            flat_counts += np.bincount(class_pairs, freqs, size**2)
        yield (flat_counts.tobytes(),)

    forward_df = shards_df.selectExpr("shard % 2 AS follows", "cells").filter(
        "follows = 0"
    )
    partial_counts = map_sorted_groups(
        forward_df, ["follows"], count_class_bigrams, "cells binary"
    ).collect()
    return sum(
        (np.frombuffer(row.cells) for row in partial_counts), np.zeros(size**2)
    ).reshape(size, size)


def _neighbour_counts(
    run: Iterator[dict], classes: Broadcast, n_words: int, turn: int, size: int
) -> Iterator[tuple[int, bytes]]:
    """Yield a shard's partial count table for each band, with a row per word in the active blocks.

    A row counts the word's successor classes, predecessor classes and successor words in its block.
    """
    shard = next(run)
    is_reversed, (words, neighbours, freqs) = shard["shard"] % 2, _unpack_bigrams(shard)
    block_starts = (
        np.arange(words[0] // _BLOCK_WORDS, words[-1] // _BLOCK_WORDS + 1)
        * _BLOCK_WORDS
    )
    block_starts = block_starts[
        (block_starts // _BLOCK_WORDS % _STEPS_PER_SWEEP == turn)
        & (block_starts < n_words)
    ]
    start_offsets, end_offsets = np.searchsorted(
        words, [block_starts, np.minimum(block_starts + _BLOCK_WORDS, n_words)]
    )
    active_indices = ragged.concat_ranges(start_offsets, end_offsets - start_offsets)
    words = words[active_indices]
    neighbours = neighbours[active_indices]
    freqs = freqs[active_indices]

    for start, end in pairwise(ragged.run_bounds(words // _BAND_WORDS)):
        band = int(words[start]) // _BAND_WORDS
        band_slice = slice(start, end)
        row_offsets = (words[band_slice] - band * _BAND_WORDS) * (
            2 * size + _BLOCK_WORDS
        )
        in_block = (
            words[band_slice] // _BLOCK_WORDS == neighbours[band_slice] // _BLOCK_WORDS
        ) & (not is_reversed)
        class_indices = (
            row_offsets + is_reversed * size + classes.value[neighbours[band_slice]]
        )
        word_indices = (
            row_offsets[in_block]
            + 2 * size
            + neighbours[band_slice][in_block] % _BLOCK_WORDS
        )
        table = np.bincount(
            np.append(class_indices, word_indices),
            np.append(freqs[band_slice], freqs[band_slice][in_block]),
        )
        nonzero_indices = np.flatnonzero(table > 0)
        yield band, _pack_cells(nonzero_indices, table[nonzero_indices])


def _run_exchange_step(
    band: pa.Table,
    classes: Broadcast,
    n_words: int,
    turn: int,
    counts: np.ndarray,
    n_classes: int,
) -> list:
    """Reassign the words in a band's active blocks; return its first word id and word classes."""
    start = band["band"][0].as_py() * _BAND_WORDS
    size = len(counts)
    table = np.zeros(_BAND_WORDS * (2 * size + _BLOCK_WORDS))
    for nonzero_indices, freqs in map(_unpack_cells, band["cells"].to_pylist()):
        table[nonzero_indices] += freqs
    table = table.reshape(-1, _BLOCK_WORDS, 2 * size + _BLOCK_WORDS)

    band_classes = classes.value[start : min(start + _BAND_WORDS, n_words)]
    block_classes = np.pad(
        band_classes, (0, -len(band_classes) % _BLOCK_WORDS)
    ).reshape(-1, _BLOCK_WORDS)
    active_blocks = slice(turn, len(block_classes), _STEPS_PER_SWEEP)
    _move_words(block_classes[active_blocks], table[active_blocks], counts, n_classes)
    return [[start], [block_classes.ravel()[: len(band_classes)].tobytes()]]


def _move_words(
    classes: np.ndarray, table: np.ndarray, counts: np.ndarray, n_classes: int
) -> None:
    """Greedily reassign each word, in place, to the class with the largest likelihood gain.

    The first axis indexes the blocks, each of which sees only its own updates.
    """
    successor_counts, predecessor_counts, in_block_counts = np.split(
        table, [len(counts), 2 * len(counts)], axis=2
    )
    block_ids = np.arange(len(classes))
    counts = np.tile(counts, (len(classes), 1, 1))
    for word in range(_BLOCK_WORDS):
        old_classes = classes[:, word]
        self_bigrams = in_block_counts[:, word, word]
        successor_counts[block_ids, :, old_classes] -= in_block_counts[:, :, word]
        predecessor_counts[block_ids, :, old_classes] -= in_block_counts[:, word, :]
        after = successor_counts[:, word]
        before = predecessor_counts[:, word]

        _update_class_counts(counts, old_classes, -after, -before, -self_bigrams)
        new_classes = np.argmax(
            _log_likelihood_gains(counts, after, before, self_bigrams[:, None])[
                :, :n_classes
            ],
            axis=1,
        )
        _update_class_counts(counts, new_classes, after, before, self_bigrams)

        successor_counts[block_ids, :, new_classes] += in_block_counts[:, :, word]
        predecessor_counts[block_ids, :, new_classes] += in_block_counts[:, word, :]
        classes[:, word] = new_classes


def _update_class_counts(
    counts: np.ndarray,
    class_ids: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_bigrams: np.ndarray,
) -> None:
    block_ids = np.arange(len(counts))
    counts[block_ids, class_ids, :] += after
    counts[block_ids, :, class_ids] += before
    counts[block_ids, class_ids, class_ids] += self_bigrams


def _log_likelihood_gains(
    counts: np.ndarray, after: np.ndarray, before: np.ndarray, self_bigrams: np.ndarray
) -> np.ndarray:
    """Return the change in :func:`log_likelihood` from adding the word to each class, per block."""

    def xlogx_delta(cells: np.ndarray, increments: np.ndarray) -> np.ndarray:
        return _xlogx(cells + increments) - _xlogx(cells)

    def sum_row_deltas(matrices: np.ndarray, increments: np.ndarray) -> np.ndarray:
        row_mask = increments > 0
        # Always include row 0 so no block has an empty segment; a zero increment changes no sum.
        row_mask[:, 0] = True
        deltas = xlogx_delta(matrices[row_mask], increments[row_mask][:, None])
        return np.add.reduceat(deltas, ragged.bounds_of(row_mask.sum(axis=1))[:-1])

    row_gains = sum_row_deltas(counts.transpose(0, 2, 1), after)
    column_gains = sum_row_deltas(counts, before)
    diagonal = counts.diagonal(axis1=1, axis2=2)
    diagonal_correction = xlogx_delta(
        diagonal + after, before + self_bigrams
    ) - xlogx_delta(diagonal, before)
    word_freqs = after.sum(axis=1, keepdims=True) + self_bigrams
    return (
        row_gains
        + column_gains
        + diagonal_correction
        - 2 * xlogx_delta(counts.sum(axis=2), word_freqs)
    )
