"""A BM25 index that answers threshold queries using block-max WAND (Ding and Suel, 2011).

The search is vectorized across all queries in a batch, so each step of the algorithm is a few array
operations rather than a loop over queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from tripmart.llm import ragged

K1, B = 1.2, 0.75
POSTINGS_PER_BLOCK = 8
# Upper bounds and scores are summed in different orders; this keeps rounding from pruning a match.
_SCORE_TOLERANCE = 1e-7


class Bm25Index:
    """An inverted index built from the fingerprint and item id of each term occurrence.

    A query is a set of terms. Its score for an item is normalized by the item's self-score, so one
    threshold between 0 and 1 works for both long and short items.
    """

    def __init__(self, fingerprints: np.ndarray, item_ids: np.ndarray, n_items: int):
        term_ids, vocabulary = pd.factorize(fingerprints)
        self.terms = pd.Index(vocabulary)
        self._end = n_items
        keys, term_freqs = np.unique(
            term_ids * (n_items + 1) + item_ids, return_counts=True
        )
        item_lengths = np.bincount(item_ids, minlength=n_items)
        term_ids, item_ids = np.divmod(keys, n_items + 1)

        doc_freqs = np.bincount(term_ids)
        idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * item_lengths[item_ids] / item_lengths.mean())
        impacts = idf[term_ids] * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        impacts /= np.bincount(item_ids, impacts)[item_ids]

        # Each posting list ends with a sentinel past the last item id, in its own block.
        list_ends = np.cumsum(doc_freqs)
        self._keys = np.insert(
            keys, list_ends, np.arange(len(list_ends)) * (n_items + 1) + n_items
        )
        self._items = self._keys % (n_items + 1)
        self._impacts = np.insert(impacts, list_ends, 0.0)
        self._firsts = ragged.bounds_of(doc_freqs + 1)[:-1]
        self._terms = ragged.parent_indices(doc_freqs + 1)

        positions = np.arange(len(self._keys)) - self._firsts[self._terms]
        is_block_start = (positions % POSTINGS_PER_BLOCK == 0) | (
            self._items == n_items
        )
        block_starts = np.flatnonzero(is_block_start)
        block_ids = np.cumsum(is_block_start) - 1
        self._list_max = np.maximum.reduceat(self._impacts, self._firsts)[self._terms]
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)[block_ids]
        self._block_last = np.maximum.reduceat(self._items, block_starts)[block_ids]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every ``(query, item, score)`` with a score of at least ``threshold``.

        ``query_ids`` and ``term_ids`` are parallel arrays; term ids are indices into :attr:`terms`.
        """
        pairs = ragged.sorted_distinct(
            query_ids * len(self._keys) + self._firsts[term_ids]
        )
        query_ids, cursors = np.divmod(pairs, max(len(self._keys), 1))
        matches: list[tuple[int, int, float]] = []
        while len(query_ids):
            query_ids, cursors, pivots = self._pivots(
                query_ids, cursors, threshold - _SCORE_TOLERANCE
            )
            offsets = ragged.run_bounds(query_ids)
            query_starts = offsets[:-1]
            query_indices = ragged.parent_indices(np.diff(offsets))

            up_to_pivot = self._items[cursors] <= pivots[query_indices]
            cursors = self._advanced(cursors, pivots[query_indices])
            is_candidate = (
                ragged.segment_sums(self._block_max[cursors] * up_to_pivot, offsets)
                >= threshold - _SCORE_TOLERANCE
            )

            to_score = np.flatnonzero(
                is_candidate[query_indices]
                & (self._items[cursors] == pivots[query_indices])
            )
            scores = np.bincount(
                query_indices[to_score], self._impacts[cursors[to_score]], len(pivots)
            )
            columns = (query_ids[query_starts], pivots, scores)
            matches.extend(
                zip(*(column[scores >= threshold].tolist() for column in columns))
            )

            # If the block-max bound is too low, skip to the next block boundary or later cursor.
            next_items = np.where(
                up_to_pivot, self._block_last[cursors] + 1, self._items[cursors]
            )
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(next_items, query_starts)
            )
            cursors = self._advanced(
                cursors, np.minimum(targets, self._end)[query_indices]
            )
            is_active = self._items[cursors] < self._end
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
        return matches

    def score(self, term_ids: np.ndarray, item_id: int) -> float:
        """Score one query against one item, without applying a threshold."""
        lookup_keys = np.unique(term_ids) * (self._end + 1) + item_id
        postings = np.searchsorted(self._keys, lookup_keys)
        return float(self._impacts[postings[self._keys[postings] == lookup_keys]].sum())

    def _pivots(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> tuple:
        """Find each query's pivot: the first item whose score upper bound reaches ``threshold``.

        Queries with no pivot are dropped.
        """
        order = np.argsort(query_ids * self._end + self._items[cursors])
        cursors = cursors[order]
        offsets = ragged.run_bounds(query_ids)
        upper_bound_sums = np.concatenate(([0], np.cumsum(self._list_max[cursors])))
        pivot_positions = np.maximum(
            np.searchsorted(
                upper_bound_sums, upper_bound_sums[offsets[:-1]] + threshold
            )
            - 1,
            offsets[:-1],
        )
        has_pivot = pivot_positions < offsets[1:]
        is_active = np.repeat(has_pivot, np.diff(offsets))
        return (
            query_ids[is_active],
            cursors[is_active],
            self._items[cursors[pivot_positions[has_pivot]]],
        )

    def _advanced(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each cursor in place to its list's first posting at or after the target item."""
        to_advance = np.flatnonzero(self._items[cursors] < targets)
        lookup_keys = (
            self._terms[cursors[to_advance]] * (self._end + 1) + targets[to_advance]
        )
        cursors[to_advance] = np.searchsorted(self._keys, lookup_keys)
        return cursors
