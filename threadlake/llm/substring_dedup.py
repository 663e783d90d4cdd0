"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus.

The corpus is too large to index in one task, so identical windows of `min_length` bytes are first
co-located. A window's anchor is its minimizer: the substring of one third its length with the
smallest hash. Identical windows have the same anchor, and adjacent windows usually share one. A
passage is a run of consecutive windows with the same anchor. Passages whose anchor occurs only once
cannot contain duplicates. The rest are shuffled by anchor, and the Burrows-Wheeler transform of
each block of passages identifies the identical windows. Hashes are only used for partitioning, so
collisions affect performance but never the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from threadlake.llm.arrays import concat_ranges, find_run_starts
from threadlake.llm.blocks import (
    BLOCK_BYTES,
    TextBlock,
    iter_key_aligned_batches,
    iter_text_blocks,
    to_utf8_bytes,
)
from threadlake.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    salted_join_by_count,
    join_documents,
    materialize_and_clean_shuffle,
    settled_briefly,
    unique_column_name,
    expand_struct,
    with_document_results,
    deduplicate_hot_keys,
)
from threadlake.llm.suffix_arrays import compute_bounded_lcp, build_suffix_array

# Small enough for a chunk's working arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_COLUMNS = (*DOC_KEY_COLUMNS, "start")
_RUN_SCHEMA = "doc long, digest long, start int, windows int"
_ANCHOR_SCHEMA = f"{_RUN_SCHEMA}, lead int, anchor long"
_RESULT_SCHEMA = "removed_spans array<struct<start: int, end: int>>, kept_bytes binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 100,
    max_group: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` UTF-8 bytes that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a smaller offset
    in the same document. Occurrences may overlap but never span documents. Adds `removed_spans`,
    the maximal removed byte ranges (end-exclusive), and `kept_bytes`. A span boundary can fall
    inside a multi-byte character.

    Nothing is removed from null or short texts. Null ids sort last, ties on id are broken by text
    hash, and rows with the same id and text count as one document and get the same result.
    `max_group` limits how many passages must be processed in one block; larger groups are split
    without affecting the result. Empty input returns an empty DataFrame, and existing columns with
    the output names are replaced.
    """
    if min_length < 1 or max_group < 1:
        raise ValueError("min_length and max_group must be positive")
    doc_key = document_key(doc_id, text)
    texts = deduplicate_hot_keys(
        docs.select(*doc_key, to_utf8_bytes(text).alias("data"))
    )
    passages = _find_candidate_passages(texts, min_length, max_group)
    first_occurrences = (
        _split_oversized_groups(passages, min_length, max_group)
        .repartition("anchor")
        .sortWithinPartitions("anchor", *_POSITION_COLUMNS)
        .mapInArrow(partial(_find_first_occurrences, length=min_length), _RUN_SCHEMA)
    )
    # A window is a duplicate if it is in a candidate passage (+1) and not a first occurrence (-1).
    runs = passages.select(*_POSITION_COLUMNS, "windows", lit(1).alias("sign"))
    runs = runs.unionByName(first_occurrences.withColumn("sign", lit(-1)))
    runs_agg = collect_set(struct("start", "windows", "sign")).alias("runs")
    runs_by_doc = materialize_and_clean_shuffle(
        runs.repartition(*DOC_KEY_COLUMNS).groupBy(*DOC_KEY_COLUMNS).agg(runs_agg)
    )

    runs_col = unique_column_name(docs, "runs")
    docs_with_runs = with_document_results(
        docs, doc_key, runs_by_doc, lambda result: {runs_col: result["runs"]}
    )
    return expand_struct(
        docs_with_runs,
        _remove_repeated_spans(to_utf8_bytes(text), col(runs_col), min_length),
    ).drop(runs_col)


def _anchor_length(length: int) -> int:
    return max(1, length // 3)


def _find_candidate_passages(
    texts: DataFrame, length: int, max_group: int
) -> DataFrame:
    """Return passages whose anchor occurs more than once. `lead` is its offset from `start`."""
    all_anchors = texts.mapInArrow(
        partial(_find_anchors, length=length), _ANCHOR_SCHEMA
    )
    with settled_briefly(all_anchors) as anchors:
        repeated_anchors = anchors.groupBy("anchor").count().where("count > 1")
        repeated_anchors = materialize_and_clean_shuffle(
            repeated_anchors.withColumn("crowded", col("count") > max_group)
        )
        spans_agg = collect_set(struct("start", "windows", "lead", "crowded")).alias(
            "cuts"
        )
        grouped_by_doc = (
            salted_join_by_count(anchors, repeated_anchors, "anchor")
            .repartition(*DOC_KEY_COLUMNS)
            .groupBy(*DOC_KEY_COLUMNS)
        )
        candidate_spans = materialize_and_clean_shuffle(grouped_by_doc.agg(spans_agg))
    passages = join_documents(texts, candidate_spans).select(
        *DOC_KEY_COLUMNS, "data", inline("cuts")
    )
    passage_bytes = _slice_bytes(col("start"), col("windows") + length - 1)
    return materialize_and_clean_shuffle(passages.withColumn("data", passage_bytes))


def _slice_bytes(offset: Column, size: Column | int) -> Column:
    return substring("data", offset + 1, size)


def _find_anchors(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    ngram_size = _anchor_length(length)
    for batch in batches:
        texts = TextBlock.of(batch["data"])
        for chunk_start in range(0, len(texts.data) - length + 1, _CHUNK_BYTES):
            hashes = _hash_ngrams(
                texts.data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1],
                ngram_size,
            )
            anchor_positions = _sliding_argmin(hashes, length - ngram_size + 1)
            doc_slice = slice(
                *np.searchsorted(
                    texts.offsets, [chunk_start, chunk_start + len(anchor_positions)]
                )
            )
            starts = np.union1d(
                find_run_starts(anchor_positions),
                texts.offsets[doc_slice] - chunk_start,
            )
            row_indices = (
                np.searchsorted(texts.offsets, chunk_start + starts, "right") - 1
            )
            max_windows = (
                texts.offsets[row_indices + 1] - (chunk_start + starts) - length + 1
            )
            window_counts = np.minimum(
                np.diff(starts, append=len(anchor_positions)), max_windows
            )
            anchor_batch = _build_run_batch(
                batch,
                row_indices,
                chunk_start + starts - texts.offsets[row_indices],
                window_counts,
            )
            anchor_batch = anchor_batch.append_column(
                "lead", pa.array(anchor_positions[starts] - starts, pa.int32())
            )
            anchor_batch = anchor_batch.append_column(
                "anchor", pa.array(hashes[anchor_positions[starts]].view(np.int64))
            )
            yield anchor_batch.filter(window_counts > 0)


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every byte n-gram by combining shorter n-gram hashes, doubling the length each pass."""
    hashes, current_size = data.astype(np.uint64), 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        combined = hashes[:-step] * np.uint64(_HASH_MULTIPLIER + 2 * current_size)
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        current_size = current_size + step
    return hashes * np.uint64(_HASH_MULTIPLIER)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return each sliding window's argmin, comparing the upper 32 bits. Ties go to the leftmost."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return minima.astype(np.uint32).astype(np.int64)


def _build_run_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> pa.RecordBatch:
    run_batch = batch.select(DOC_KEY_COLUMNS).take(row_indices)
    run_batch = run_batch.append_column("start", pa.array(starts, pa.int32()))
    return run_batch.append_column("windows", pa.array(window_counts, pa.int32()))


def _split_oversized_groups(
    passages: DataFrame, length: int, max_group: int
) -> DataFrame:
    """Key passages by an `anchor` that identical windows share, with at most `max_group` per key."""
    columns = ("anchor", *_POSITION_COLUMNS, "data")
    anchor = xxhash64(_slice_bytes(col("lead"), _anchor_length(length)))
    passages = passages.withColumn("anchor", anchor)
    within_limit = passages.where("NOT crowded").select(*columns)
    oversized = passages.where("crowded")
    band_width = length - _anchor_length(length) + 1
    while band_width and not oversized.isEmpty():
        band_width //= 4
        banded = materialize_and_clean_shuffle(
            _deduplicate_passages(
                _split_into_bands(
                    _deduplicate_passages(oversized), band_width + 1, length
                )
            )
        )
        hot_anchors = materialize_and_clean_shuffle(
            banded.groupBy("anchor").count().where(col("count") > max_group)
        )
        within_limit = within_limit.union(
            salted_join_by_count(banded, hot_anchors, "anchor", "left_anti").select(
                *columns
            )
        )
        oversized = salted_join_by_count(banded, hot_anchors, "anchor", "left_semi")
    return (
        within_limit if band_width else within_limit.union(oversized.select(*columns))
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    dedup_cols = ("anchor", "data", "windows", "lead")
    earliest = passages.groupBy(*dedup_cols).agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("place")
    )
    return earliest.select(*dedup_cols, "place.*")


def _split_into_bands(passages: DataFrame, band_width: int, length: int) -> DataFrame:
    """Split passages into bands of `band_width` by each window's distance from the anchor.

    The windows in a band share a much longer substring than the anchor, and that substring becomes
    their new anchor. Identical windows fall into the same band, so they remain co-located.
    """
    lead, band_start = col("lead"), col("near")
    last_lead = lead - col("windows") + 1
    band_starts = sequence(last_lead - last_lead % band_width, lead, lit(band_width))
    offset = greatest(lead - (band_start + band_width - 1), lit(0))
    window_count = lead - offset - greatest(band_start, last_lead) + 1
    return passages.withColumn("near", explode(band_starts)).select(
        xxhash64(
            "anchor",
            band_start,
            _slice_bytes(lead - band_start, length - band_width + 1),
        ).alias("anchor"),
        *DOC_KEY_COLUMNS,
        (col("start") + offset).alias("start"),
        window_count.alias("windows"),
        (lead - offset).alias("lead"),
        _slice_bytes(offset, window_count + length - 1).alias("data"),
    )


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows. Passages must be sorted by anchor and position."""
    for block in iter_key_aligned_batches(
        batches, "anchor", max(1, 2 * _CHUNK_BYTES // length)
    ):
        passage_ids, passages = TextBlock.of(block["data"]).distinct()
        earliest_rows = np.unique(passage_ids, return_index=True)[1]
        first_positions = _find_first_window_positions(passages, length)
        passage_indices = (
            np.searchsorted(passages.offsets, first_positions, "right") - 1
        )
        run_starts = find_run_starts(
            first_positions - np.arange(len(first_positions)) + passage_indices
        )
        row_indices = earliest_rows[passage_indices[run_starts]]
        run_offsets = (
            first_positions[run_starts] - passages.offsets[passage_indices[run_starts]]
        )
        starts = block["start"].to_numpy()[row_indices] + run_offsets
        yield _build_run_batch(
            block, row_indices, starts, np.diff(run_starts, append=len(first_positions))
        )


def _find_first_window_positions(passages: TextBlock, length: int) -> np.ndarray:
    """Return the leftmost position of each distinct window that fits within a passage."""
    symbols = np.append(passages.data + np.uint16(1), np.uint16(0))
    suffix_array = build_suffix_array(symbols, length)
    lcp = compute_bounded_lcp(symbols[suffix_array - 1], length)
    positions = np.full(len(symbols), len(symbols))
    valid_starts = concat_ranges(
        passages.offsets[:-1], np.diff(passages.offsets) - length + 1
    )
    positions[valid_starts] = valid_starts
    leftmost = np.minimum.reduceat(
        positions[suffix_array], np.flatnonzero(lcp < length)
    )
    return np.sort(leftmost[leftmost < len(symbols)])


def _remove_repeated_spans(data: Column, runs: Column, length: int) -> Column:
    result_type = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text_array, runs_array in batches:
            for first_row, texts in iter_text_blocks(text_array, BLOCK_BYTES):
                indexed_texts = enumerate(texts, first_row)
                yield pa.array(
                    [
                        _remove_spans_from_document(raw, runs_array[i], length)
                        for i, raw in indexed_texts
                    ],
                    arrow_type,
                )

    return arrow_udf(remove_spans, result_type).asNondeterministic()(data, runs)


def _remove_spans_from_document(
    raw: bytes, runs: pa.ListScalar, length: int
) -> tuple[list[tuple[int, int]], bytes]:
    if not runs.is_valid:
        return [], raw
    starts, window_counts, signs = (field.to_numpy() for field in runs.values.flatten())
    endpoints, endpoint_indices = np.unique(
        np.concatenate([starts, starts + window_counts]), return_inverse=True
    )
    boundaries = endpoints[
        np.bincount(endpoint_indices, np.concatenate([signs, -signs])) != 0
    ].tolist()
    spans, kept_parts, cursor = [], [], 0
    for start, end in zip(boundaries[::2], boundaries[1::2], strict=True):
        kept_parts.append(raw[cursor:start])
        start = spans.pop()[0] if spans and start <= cursor else start
        cursor = end + length - 1
        spans.append((start, cursor))
    return spans, b"".join([*kept_parts, raw[cursor:]])
