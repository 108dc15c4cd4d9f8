"""Batched byte-level BPE encoding with a pretrained vocabulary."""

from __future__ import annotations

import base64
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tripmart.llm.words import byte_mask, flatten_to_bytes, slice_buffer

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that vocabularies in this format apply before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# This delimiter never occurs in a segment, since texts are split between a letter and punctuation.
_DIVIDER = "a!"


class Tokenizer:
    """A BPE tokenizer for a ``.tiktoken`` rank file. The next unused id is the end-of-text token.

    Only the process that creates it reads the file, by default one in ``$TOKENIZER_DIR``.
    """

    def __init__(self, rank_file: str | None = None):
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        lines = map(bytes.split, path.read_bytes().splitlines())
        self.name = path.name
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(self.ranks.values()) + 1
        self.dtype = np.dtype(np.uint16 if self.end_of_text < 1 << 16 else np.uint32)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_piece_encoding"
        }

    def encoding(
        self, special_tokens: dict[str, int] | None = None
    ) -> tiktoken.Encoding:
        """Build a ``tiktoken.Encoding`` for this vocabulary, with no special tokens by default."""
        return tiktoken.Encoding(
            self.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens or {},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids followed by end-of-text. Nulls are treated as empty.

        No token spans a printable ASCII character followed by a space, or an ASCII letter followed
        by an ASCII non-letter. Splitting at these boundaries gives highly repetitive segments,
        which are deduplicated so that each is encoded only once.
        """
        data, text_offsets = flatten_to_bytes(texts)
        raw = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[1:-1] = (raw[:-1] > 0x20) & (raw[:-1] < 0x7F) & (raw[1:] == 0x20)
        is_letter = byte_mask(data, string.ascii_letters.encode())
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (raw[1:] < 0x80)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = slice_buffer(data, segment_offsets).dictionary_encode()

        id_bytes, id_byte_offsets = flatten_to_bytes(
            self._encode_pieces(segments.dictionary).take(segments.indices)
        )
        token_offsets = (
            id_byte_offsets[np.searchsorted(segment_offsets, text_offsets)]
            // self.dtype.itemsize
        )
        ids_with_eot = np.insert(
            np.frombuffer(id_bytes, self.dtype), token_offsets[1:], self.end_of_text
        )
        return slice_buffer(
            ids_with_eot,
            (token_offsets + np.arange(len(token_offsets))) * self.dtype.itemsize,
        )

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        """Encode all segments in one call, using a special token as the delimiter."""
        joined = _DIVIDER.encode().join([*segments.to_numpy(zero_copy_only=False), b""])
        text = joined.decode(errors="replace")
        ids = self._piece_encoding.encode_to_numpy(text, allowed_special="all")
        delimiter_positions = np.flatnonzero(ids == self.end_of_text)
        token_offsets = np.append(
            0, delimiter_positions - np.arange(len(delimiter_positions))
        )
        return slice_buffer(
            np.delete(ids, delimiter_positions).astype(self.dtype),
            token_offsets * self.dtype.itemsize,
        )

    @cached_property
    def _piece_encoding(self) -> tiktoken.Encoding:
        return self.encoding({_DIVIDER: self.end_of_text})
