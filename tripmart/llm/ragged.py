"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    bounds = bounds_of(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty one. The lists must cover ``values``."""
    totals = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = bounds[1:] > bounds[:-1]
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def pack(values: np.ndarray) -> bytes:
    """Compress integers with a byte shuffle and zstd, so that small values take little space."""
    byte_matrix = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
    header = np.array([np.bitwise_or.reduce(values), len(values)], "<i8")
    planes = byte_matrix.T[np.flatnonzero(header[:1].view(np.uint8))]
    return header.tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by :func:`pack`."""
    byte_indices = [byte_index for byte_index, used in enumerate(packed[:8]) if used]
    count = int.from_bytes(packed[8:16], "little")
    planes = np.frombuffer(
        pa.decompress(packed[16:], len(byte_indices) * count, "zstd"), np.uint8
    )
    byte_matrix = np.zeros((count, 8), np.uint8)
    for byte_index, plane in zip(
        byte_indices, planes.reshape(len(byte_indices), count)
    ):
        byte_matrix[:, byte_index] = plane
    return byte_matrix.view("<i8").ravel()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def duplicate_mask(
    fingerprints: np.ndarray, list_ids: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Mark duplicate fingerprints within each list; ``first_too`` also marks the first occurrence."""
    return (
        pd.Series(fingerprints ^ mix64(list_ids))
        .duplicated(False if first_too else "first")
        .values
    )
