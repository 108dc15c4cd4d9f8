"""Exact set containment join between many small sets and a few templates.

Containment is the fraction of a template's tokens that appear in a set. Tokens are represented by
their global frequency rank, rarest first. Candidates are pruned with the prefix, length and
positional filters from PPJoin (Xiao et al., 2008), none of which produces false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tripmart.llm import ragged
from tripmart.llm.prefixes import min_overlap


class ContainmentIndex:
    """An inverted index of the prefixes of ``templates``, each a sorted array of distinct ranks."""

    def __init__(self, templates: Sequence[np.ndarray], n_ranks: int, percent: int):
        self.sizes = np.array([len(template) for template in templates])
        self._n_ranks = n_ranks
        self._ranks = np.concatenate(templates)
        self._starts = ragged.bounds_of(self.sizes)[:-1]
        self._needed = min_overlap(self.sizes, percent)

        # Prefix filter: a set with none of a template's rarest tokens can't reach the min overlap.
        prefix_lengths = self.sizes - self._needed + 1
        positions = ragged.concat_ranges(self._starts, prefix_lengths)
        template_ids = ragged.parent_indices(prefix_lengths)
        order = np.argsort(self._ranks[positions], kind="stable")
        self._list_templates = template_ids[order]
        self._list_remaining = (
            (self._starts + self.sizes)[template_ids] - positions - 1
        )[order]
        self._list_lengths = np.bincount(self._ranks[positions], minlength=n_ranks)
        self._list_starts = ragged.bounds_of(self._list_lengths)

    def matches(self, set_ids: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Match ``(set id, token rank)`` pairs and return ``(set_ids, template_ids, overlaps)``."""
        member_keys = ragged.sorted_distinct(set_ids * self._n_ranks + ranks)
        set_ids, template_ids = self._candidates(*np.divmod(member_keys, self._n_ranks))

        sizes = self.sizes[template_ids]
        ranks = self._ranks[ragged.concat_ranges(self._starts[template_ids], sizes)]
        lookup_keys = np.repeat(set_ids, sizes) * self._n_ranks + ranks
        is_member = (
            member_keys.take(np.searchsorted(member_keys, lookup_keys), mode="clip")
            == lookup_keys
        )
        overlaps = ragged.segment_sums(is_member, ragged.bounds_of(sizes))
        is_match = overlaps >= self._needed[template_ids]
        return set_ids[is_match], template_ids[is_match], overlaps[is_match]

    def _candidates(
        self, set_ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        set_bounds = ragged.run_bounds(set_ids)
        set_indices = ragged.parent_indices(np.diff(set_bounds))
        probes = ragged.parent_indices(self._list_lengths[ranks])
        postings = ragged.concat_ranges(
            self._list_starts[ranks], self._list_lengths[ranks]
        )

        # Length filter: the set must be at least as large as the template's min overlap.
        length_mask = (
            np.diff(set_bounds)[set_indices[probes]]
            >= self._needed[self._list_templates[postings]]
        )
        probes = probes[length_mask]
        postings = postings[length_mask]

        pair_keys = set_ids[probes] * len(self.sizes) + self._list_templates[postings]
        order = np.argsort(pair_keys, kind="stable")
        pair_bounds = ragged.run_bounds(pair_keys[order])
        probes = probes[order[pair_bounds[1:] - 1]]
        postings = postings[order[pair_bounds[1:] - 1]]

        # Positional filter: both sides need enough tokens left after their last prefix match.
        template_ids = self._list_templates[postings]
        remaining = np.minimum(
            set_bounds[set_indices[probes] + 1] - probes - 1,
            self._list_remaining[postings],
        )
        is_candidate = np.diff(pair_bounds) + remaining >= self._needed[template_ids]
        return set_ids[probes[is_candidate]], template_ids[is_candidate]
