"""A word-level suffix automaton that tracks the first document containing each substring."""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence

import numpy as np


def build_automaton(passages: Iterable[tuple[int, Sequence[bytes]]]) -> bytes:
    """Build and serialize an automaton from ``(doc_id, words)`` passages sorted by ascending id.

    Uses the online construction of Blumer et al. (1985), linear in the number of words. An empty
    word is appended to each passage as a sentinel, so matches never cross passage boundaries.
    """
    symbols = {b"": 0}
    transitions: list[dict[int, int]] = [{}]
    links, max_lengths, first_docs = [-1], [0], [0]

    def add_state(edges: dict[int, int], link: int, length: int, doc_id: int) -> int:
        transitions.append(edges)
        links.append(link)
        max_lengths.append(length)
        first_docs.append(doc_id)
        return len(transitions) - 1

    last = 0
    for doc_id, words in passages:
        for word in (*words, b""):
            symbol = symbols.setdefault(word, len(symbols))
            state = last
            last = add_state({}, 0, max_lengths[last] + 1, doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if max_lengths[target] == max_lengths[state] + 1:
                links[last] = target
                continue
            clone = add_state(
                transitions[target].copy(),
                links[target],
                max_lengths[state] + 1,
                first_docs[target],
            )
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = links[state]
            links[target] = links[last] = clone

    buffer = io.BytesIO()
    np.savez(
        buffer,
        words=np.frombuffer(b" ".join(symbols), np.uint8),
        degrees=np.array([len(edges) for edges in transitions], np.int32),
        symbols=np.array(
            [symbol for edges in transitions for symbol in edges], np.int32
        ),
        targets=np.array(
            [target for edges in transitions for target in edges.values()], np.int32
        ),
        links=np.array(links, np.int32),
        longest=np.array(max_lengths, np.int32),
        first_docs=np.array(first_docs, np.int64),
    )
    return buffer.getvalue()


class SuffixAutomaton:
    """A substring matcher deserialized from the output of :func:`build_automaton`."""

    def __init__(self, serialized: bytes):
        arrays = np.load(io.BytesIO(serialized))
        words = arrays["words"].tobytes().split(b" ")
        self._links = arrays["links"].tolist()
        self._longest = arrays["longest"].tolist()
        self._first_docs = arrays["first_docs"].tolist()
        # Transitions are keyed by the source state plus the word's offset.
        n_states = len(self._links)
        self._offsets = {word: symbol * n_states for symbol, word in enumerate(words)}
        keys = np.repeat(np.arange(n_states), arrays["degrees"]) + arrays[
            "symbols"
        ] * np.int64(n_states)
        self._moves = dict(zip(keys.tolist(), arrays["targets"].tolist()))

    def matching_statistics(self, words: Sequence[bytes], before_id: int) -> list[int]:
        """Return the longest match length ending at each word, among doc ids < ``before_id``."""
        next_state = self._moves.get
        links = self._links
        max_lengths = self._longest
        first_docs = self._first_docs
        state = length = 0
        lengths = []
        for offset in map(self._offsets.get, words):
            if offset is None:
                state = length = 0
            else:
                while state and not (
                    (target := next_state(offset + state))
                    and first_docs[target] < before_id
                ):
                    state = links[state]
                    length = max_lengths[state]
                if state or first_docs[target := next_state(offset)] < before_id:
                    state, length = target, length + 1
            lengths.append(length)
        return lengths

    def maximal_matches(
        self, words: Sequence[bytes], before_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return ``(start, end)`` spans of maximal matches with at least ``min_words`` words."""
        lengths = np.array(self.matching_statistics(words, before_id))
        ends = np.flatnonzero(
            (lengths >= min_words) & (np.append(lengths[1:], 0) <= lengths)
        )
        return list(zip((ends + 1 - lengths[ends]).tolist(), (ends + 1).tolist()))
