"""The adaptive prefix filter for Jaccard joins (Wang, Li and Feng, SIGMOD 2012).

With all sets sorted in one global order, a set of ``n`` tokens that must share ``a`` of them has
its first ``k`` shared tokens among its first ``n - a + k``. A longer prefix costs more inverted
index lookups but requires more matches, which leaves fewer candidate pairs to verify.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from tripmart.llm import ragged

MAX_MATCHES = 16


def min_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Return the minimum number of tokens a set must share to reach the Jaccard threshold."""
    return -(-percent * size // 100)


def max_candidate_size(size: int, overlap: np.ndarray, percent: int) -> np.ndarray:
    """Return the largest candidate set size for which ``overlap`` meets the Jaccard threshold."""
    return overlap * (100 + percent) // percent - size


def choose_prefix_match_count(frequencies: np.ndarray, shortest: int) -> int:
    """Choose the number of required prefix matches that minimises the estimated cost.

    ``frequencies`` are the document frequencies of a set's shared tokens, ascending, and
    ``shortest`` is the length of its one-match prefix. Probing costs one step per posting. Lists
    with ``e`` postings yield at most ``e / k`` candidates with ``k`` matches, and verifying a
    candidate costs one step per token.
    """
    probe_costs = np.cumsum(frequencies[: shortest + MAX_MATCHES - 1] - 1)[
        shortest - 1 :
    ]
    max_candidates = np.minimum.accumulate(
        probe_costs / np.arange(1, len(probe_costs) + 1)
    )
    return int(np.argmin(probe_costs + len(frequencies) * max_candidates)) + 1


def find_similar_sets(
    tokens: Sequence[np.ndarray],
    sizes: np.ndarray,
    min_matches: np.ndarray,
    sides: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each matching set's index, its earlier matches on other join sides, and the overlaps.

    ``tokens`` are in the global order and exclude tokens unique to one set, while ``sizes`` count
    all tokens. A pair is verified if its prefix overlap reaches the lower of its ``min_matches``.
    """
    lengths = np.array([len(token_set) for token_set in tokens])
    starts = ragged.bounds_of(lengths)[:-1]
    codes, vocabulary = pd.factorize(np.concatenate(tokens))

    prefix_lengths = lengths - min_overlap(sizes, percent) + min_matches
    prefix_codes = codes[ragged.concat_ranges(starts, prefix_lengths)]
    posting_lists = ragged.parent_indices(prefix_lengths)[np.argsort(prefix_codes)]
    list_lengths = np.bincount(prefix_codes, minlength=len(vocabulary))
    list_starts = ragged.bounds_of(list_lengths)

    last_probe = np.full(len(vocabulary), -1)
    for probe in range(1, len(tokens)):
        probe_codes = codes[starts[probe] : starts[probe] + lengths[probe]]
        prefix = probe_codes[: prefix_lengths[probe]]
        hits = posting_lists[
            ragged.concat_ranges(list_starts[prefix], list_lengths[prefix])
        ]
        size, earlier_sizes = sizes[probe], sizes[:probe]
        candidates = np.flatnonzero(
            (
                np.bincount(hits)[:probe]
                >= np.minimum(min_matches[:probe], min_matches[probe])
            )
            & _meets_jaccard_threshold(
                np.minimum(lengths[:probe], lengths[probe]),
                earlier_sizes + size,
                percent,
            )
            & (sides[:probe] != sides[probe])
        )
        if not len(candidates):
            continue
        last_probe[probe_codes] = probe
        candidate_codes = codes[
            ragged.concat_ranges(starts[candidates], lengths[candidates])
        ]
        overlaps = ragged.segment_sums(
            last_probe[candidate_codes] == probe, ragged.bounds_of(lengths[candidates])
        )
        is_similar = _meets_jaccard_threshold(
            overlaps, sizes[candidates] + size, percent
        )
        if is_similar.any():
            yield probe, candidates[is_similar], overlaps[is_similar]


def _meets_jaccard_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlaps >= percent * (size_sums - overlaps)
