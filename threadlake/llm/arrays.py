"""Indexing utilities for ragged arrays stored as flat NumPy arrays of concatenated segments."""

from __future__ import annotations

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_lookup(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in `sorted_values`, or `len(sorted_values)` if not found."""
    indices = np.searchsorted(sorted_values, queries)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != queries] = len(
            sorted_values
        )
    return indices
