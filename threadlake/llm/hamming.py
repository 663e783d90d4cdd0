"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

By the pigeonhole principle, two fingerprints that differ in at most k bits agree on at least one of
any k + 1 disjoint sets of bits. Each fingerprint is therefore assigned to k + 1 buckets, and each
bucket's trie is self-joined. Oversized buckets are split recursively in the same way, using the
bits that are not yet masked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, xxhash64

from threadlake.llm.arrays import find_run_starts
from threadlake.llm.blocks import iter_key_aligned_batches
from threadlake.llm.documents import salted_join_by_count, materialize_and_clean_shuffle

_FINGERPRINT_BITS = 64
_BLOCK_ROWS = 1 << 14
_MAX_NODE_PAIRS = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 1 << 15
) -> DataFrame:
    """Return (source, target) edges that connect similar distinct values of `fingerprint`.

    Two fingerprints are linked if their Hamming distance is at most `max_distance`. Each bucket
    emits only a spanning forest of its links, which preserves the connected components and keeps
    the edge count low even for dense clusters. Each trie holds at most `max_bucket` fingerprints;
    this limit does not reduce recall.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must be between 0 and the binary logarithm of max_bucket"
        )
    bucketed_df = reduce(
        DataFrame.union, _assign_buckets(fingerprints, max_distance + 1, max_bucket)
    )
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_df.mapInArrow(
        partial(_build_spanning_forests, budget=max_distance),
        "source long, target long",
    )


def _assign_buckets(
    fingerprints: DataFrame, num_bands: int, max_bucket: int
) -> Iterator[DataFrame]:
    pending_df, masks = fingerprints.select(
        "fingerprint", _signed_long_lit(0).alias("mask")
    ), {0}
    while True:
        refined_masks = {mask: _refine_mask(mask, num_bands) for mask in masks}
        mask_lookup = map_from_arrays(
            array(*map(_signed_long_lit, refined_masks)),
            array(
                *(
                    array(*map(_signed_long_lit, child_masks))
                    for child_masks in refined_masks.values()
                )
            ),
        )
        bucketed_df = pending_df.select(
            "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
        )
        masked_bits = col("fingerprint").bitwiseAND(col("mask"))
        bucketed_df = bucketed_df.withColumn("bucket", xxhash64("mask", masked_bits))
        oversized_df = materialize_and_clean_shuffle(
            bucketed_df.groupBy("bucket").count().filter(col("count") > max_bucket)
        )
        yield salted_join_by_count(
            bucketed_df, oversized_df, "bucket", "left_anti"
        ).select("bucket", "fingerprint")
        if oversized_df.isEmpty():
            return
        pending_df = materialize_and_clean_shuffle(
            salted_join_by_count(
                bucketed_df, oversized_df, "bucket", "left_semi"
            ).distinct()
        )
        masks = {mask for child_masks in refined_masks.values() for mask in child_masks}


def _refine_mask(mask: int, num_bands: int) -> list[int]:
    unmasked_bits = [
        1 << bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1
    ]
    return [mask | sum(unmasked_bits[band::num_bands]) for band in range(num_bands)]


def _signed_long_lit(bits: int) -> Column:
    return lit(bits - (bits >> _FINGERPRINT_BITS - 1 << _FINGERPRINT_BITS)).cast("long")


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_key_aligned_batches(batches, "bucket", _BLOCK_ROWS):
        buckets = block["bucket"].to_numpy()
        values = block["fingerprint"].to_numpy()
        values = values[np.lexsort([values.view(np.uint64), buckets])]
        roots = np.arange(len(values))
        for left, right in trie_self_join(
            values.view(np.uint64), find_run_starts(buckets), budget
        ):
            _union_components(roots, left, right)
        is_non_root = values != values[roots]
        yield pa.record_batch(
            {"source": values[is_non_root], "target": values[roots[is_non_root]]}
        )


def trie_self_join(
    values: np.ndarray, starts: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs in the same trie whose Hamming distance is at most `budget`.

    Each trie is a sorted run of distinct `values` beginning at an offset in `starts`, and a node is
    the range of values sharing a prefix. Node pairs are expanded one bit at a time and pruned once
    their accumulated distance exceeds `budget`. Batched depth-first traversal keeps the number of
    pending pairs small.
    """
    cumulative_ones = np.zeros((_FINGERPRINT_BITS, len(values) + 1), np.int32)
    for bit in range(_FINGERPRINT_BITS):
        cumulative_ones[bit, 1:] = np.cumsum(values >> bit & 1)
    ends = np.append(starts[1:], len(values))
    stack = [
        (
            _FINGERPRINT_BITS - 1,
            np.array([starts, ends, starts, ends, np.zeros_like(starts)], np.int32),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        left_low, left_high, right_low, right_high, _ = pairs
        # Nodes with a single value cannot branch further, so compare such pairs directly.
        is_leaf_pair = ((left_high - left_low == 1) & (right_high - right_low == 1)) | (
            bit < 0
        )
        left = left_low[is_leaf_pair]
        right = right_low[is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(values[left] ^ values[right]) <= budget
        )
        yield left[is_match], right[is_match]
        children = _expand_node_pairs(
            pairs[:, ~is_leaf_pair], cumulative_ones[bit], budget
        )
        for start in range(0, children.shape[1], _MAX_NODE_PAIRS):
            stack.append((bit - 1, children[:, start : start + _MAX_NODE_PAIRS]))


def _expand_node_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, budget: int
) -> np.ndarray:
    left_low, left_high, right_low, right_high, distances = pairs
    left_bounds = (
        left_low,
        left_high - (cumulative_ones[left_high] - cumulative_ones[left_low]),
        left_high,
    )
    right_bounds = (
        right_low,
        right_high - (cumulative_ones[right_high] - cumulative_ones[right_low]),
        right_high,
    )
    children = []
    for left_bit, right_bit in product((0, 1), repeat=2):
        child_bounds = (
            *left_bounds[left_bit : left_bit + 2],
            *right_bounds[right_bit : right_bit + 2],
        )
        child = np.array([*child_bounds, distances + (left_bit != right_bit)])
        is_non_empty = (child[0] < child[1]) & (child[2] < child[3])
        children.append(
            child[:, is_non_empty & (child[0] <= child[2]) & (child[4] <= budget)]
        )
    return np.concatenate(children, axis=1)


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components joined by each edge in place, using the smallest index as the root."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
