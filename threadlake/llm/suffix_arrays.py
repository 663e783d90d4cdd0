"""Per-block suffix arrays, and LCP arrays computed from the Burrows-Wheeler transform (BWT)."""

from __future__ import annotations

import numpy as np

from threadlake.llm.arrays import concat_ranges


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first `depth` symbols.

    `symbols` must be non-empty and non-negative. This generalises prefix doubling: each pass packs
    as many ranks from the previous pass as fit into one integer sort key, multiplying the sorted
    prefix length by that number.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        shifts = range(prefix_length, depth, prefix_length)[: 63 // rank_bits - 1]
        keys = ranks.copy()
        for shift in shifts:
            keys <<= rank_bits
            keys[: max(size - shift, 0)] |= ranks[shift:]
        suffix_array = np.argsort(keys)
        prefix_length *= len(shifts) + 1
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=0) != 0)
        if ranks[suffix_array[-1]] == size:
            return suffix_array


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array, with values capped at `max_lcp`.

    `bwt` holds the symbol preceding each sorted suffix, for a text that ends in a unique smallest
    sentinel. Suffixes with a common prefix form an interval. Extending the intervals of all
    length-k strings one symbol to the left gives those of length k + 1, and a previously unseen
    interval end separates two suffixes with an LCP of exactly k. Only those intervals are extended
    further (Beller, Gog, Ohlebusch and Schnattinger, 2013). Values are found in increasing order,
    so the search stops at `max_lcp` and longer repeats add no cost.
    """
    size = len(bwt)
    lf_mapping, prev_occurrence, next_occurrence = _build_occurrence_links(bwt)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(max_lcp):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, sizes)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, sizes)]
        # The new intervals do not overlap, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_unseen = lcp[ends] == max_lcp
        starts, ends = starts[is_unseen], ends[is_unseen]
        if not len(starts):
            break
        lcp[ends] = length
    return lcp[:size]


def _build_occurrence_links(bwt: np.ndarray) -> np.ndarray:
    """Return each row's LF mapping and the previous and next rows with the same BWT symbol."""
    size = len(bwt)
    sorted_rows = np.argsort(bwt, kind="stable")
    is_same_symbol = np.diff(bwt[sorted_rows]) == 0
    lf_mapping, prev_occurrence, next_occurrence = links = np.empty((3, size), np.int32)
    lf_mapping[sorted_rows] = np.arange(size)
    prev_occurrence[sorted_rows] = np.append(
        -1, np.where(is_same_symbol, sorted_rows[:-1], -1)
    )
    next_occurrence[sorted_rows] = np.append(
        np.where(is_same_symbol, sorted_rows[1:], size), size
    )
    return links
