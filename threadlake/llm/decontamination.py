"""Detect benchmark contamination in training documents using suffix arrays.

The corpus is never shuffled. Each task splits its documents into shards, builds a word-level suffix
array per shard, and binary-searches it for every suffix of every benchmark item.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_sort,
    coalesce,
    col,
    count,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from threadlake.llm.arrays import offsets_to_segment_ids, concat_ranges
from threadlake.llm.blocks import (
    TextBlock,
    TokenizedTexts,
    map_texts,
    tokenize_words,
    to_utf8_bytes,
)
from threadlake.llm.documents import unique_column_name
from threadlake.llm.suffix_arrays import build_suffix_array
from threadlake.runtime.scratch import stage

_MATCH_RESULT_SCHEMA = """
    matches array<struct<start: int, words: int, item_id: string, item_start: int>>,
    item_ids array<string>, n_words long
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_part_bytes: int = 16 << 20,
    text: str = "text",
) -> DataFrame:
    """Flag documents that share `window` consecutive words with a benchmark item.

    `benchmark` has columns (item_id, text). An item shorter than `window` must match in full, and
    an item with no words never matches. Words are runs of ASCII letters, digits and non-ASCII
    characters; matching is case-insensitive for A-Z only. Adds these columns:

    - `matches`: the maximal exact matches, each with its `start` and length in `words` in the
      document, and the `item_id` and `item_start` of the first item that contains it;
    - `item_ids`: the distinct ids of all matching items, as sorted strings; a null id becomes "";
    - `n_words`, `n_hit` (the number of words covered by matches) and `contaminated`.

    Null text is treated as empty. Each row is searched in full, independently of other rows. The
    benchmark is broadcast in partitions of at most `max_part_bytes` (or a single item), and each
    additional partition costs another pass over `docs`. Empty input gives empty output, an empty
    benchmark flags nothing, and existing columns with the same names are overwritten.
    """
    if window < 1:
        raise ValueError("window must be positive")
    temp_col = unique_column_name(docs, "found")
    results, searched_df = col(temp_col), None
    for partition_df in _partition_benchmark(benchmark, max_part_bytes):
        partition_result = _find_matches(partition_df, window, text)
        if searched_df is None:
            searched_df = docs.withColumn(temp_col, array(partition_result))
        else:
            searched_df = stage(searched_df).withColumn(
                temp_col, array_append(results, partition_result)
            )

    matches = array_sort(flatten(results["matches"]))
    output_columns = {
        "n_words": results[0]["n_words"],
        "n_hit": _count_covered_words(matches),
        "matches": matches,
        "item_ids": array_sort(array_distinct(flatten(results["item_ids"]))),
        "contaminated": size(matches) > 0,
    }
    return searched_df.withColumns(output_columns).drop(temp_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text"
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, unchanged."""
    nested_df = docs.select(struct("*").alias("row"))
    flagged_df = find_contamination(nested_df, benchmark, window, text=f"row.{text}")
    return flagged_df.filter("NOT contaminated").select("row.*")


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items_df = stage(
        benchmark.select(
            item_id.alias("item_id"), to_utf8_bytes("text").alias("data")
        ).distinct()
    )
    total_bytes = F.sum(octet_length("item_id") + octet_length("data") + 8).alias(
        "size"
    )
    num_partitions = max(
        1, math.ceil((items_df.agg(total_bytes).first()["size"] or 0) / max_bytes)
    )
    while True:
        partition_id = pmod(xxhash64("item_id", "data"), lit(num_partitions))
        stats = (
            items_df.groupBy(partition_id.alias("part"))
            .agg(total_bytes, count("*").alias("items"))
            .collect()
        )
        if all(row["size"] <= max_bytes or row["items"] == 1 for row in stats):
            return [
                items_df.filter(partition_id == row["part"]) for row in sorted(stats)
            ] or [items_df]
        num_partitions *= 2


def _find_matches(partition_df: DataFrame, window: int, text: str) -> Column:
    table = partition_df.toArrow().sort_by(
        [("item_id", "ascending"), ("data", "ascending")]
    )
    words = tokenize_words(TextBlock.of(table["data"].combine_chunks()))
    return map_texts(
        _BenchmarkIndex(table["item_id"].to_pylist(), words, window).search,
        _MATCH_RESULT_SCHEMA,
        text,
    )


def _count_covered_words(matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["words"])
        covered_words = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(covered_words.alias("words"), end.alias("end"))

    initial = struct(lit(0).cast("long").alias("words"), lit(0).alias("end"))
    return aggregate(matches, initial, merge_match)["words"]


@dataclass(frozen=True)
class _BenchmarkIndex:
    """One tokenized benchmark partition. Suffixes are identified by their offset in `words.ids`."""

    ids: list[str]
    words: TokenizedTexts
    window: int

    def search(self, texts: TextBlock) -> list[tuple[list[tuple], list[str], int]]:
        """Return (matches, matching item ids, word count) for each document in a shard."""
        shard = tokenize_words(texts)
        symbols = np.insert(shard.ids + 1, shard.offsets[1:], 0)
        doc_offsets = shard.offsets + np.arange(len(texts) + 1)
        doc_by_position = offsets_to_segment_ids(doc_offsets)
        item_by_position = offsets_to_segment_ids(self.words.offsets)
        item_sizes = np.diff(self.words.offsets)
        min_lengths = np.minimum(item_sizes, self.window)[item_by_position]
        suffix_array = build_suffix_array(symbols, item_sizes.max(initial=1))

        match_lengths, source_suffixes = np.zeros((2, len(symbols)), np.int64)
        item_ids = [set() for _ in range(len(texts))]
        for length, suffixes, lows, highs in self._intervals(
            shard, symbols, suffix_array, min_lengths
        ):
            first_indices = np.unique(lows, return_index=True)[1]
            sizes = highs[first_indices] - lows[first_indices]
            positions = suffix_array[concat_ranges(lows[first_indices], sizes)]
            match_lengths[positions], source_suffixes[positions] = length, np.repeat(
                suffixes[first_indices], sizes
            )

            is_new = min_lengths[suffixes] == length
            ids_by_interval = defaultdict(set)
            for low, high, item in zip(
                lows[is_new],
                highs[is_new],
                item_by_position[suffixes[is_new]],
                strict=True,
            ):
                ids_by_interval[low, high].add(self.ids[item])
            for (low, high), ids in ids_by_interval.items():
                for document in set(doc_by_position[suffix_array[low:high]].tolist()):
                    item_ids[document] |= ids

        starts = np.flatnonzero(match_lengths)
        running_max_end = np.maximum.accumulate(starts + match_lengths[starts])
        matches = [[] for _ in range(len(texts))]
        for start in starts[np.diff(running_max_end, prepend=0) > 0]:
            document = doc_by_position[start]
            item = item_by_position[source_suffixes[start]]
            item_location = (
                self.ids[item],
                source_suffixes[start] - self.words.offsets[item],
            )
            matches[document].append(
                (start - doc_offsets[document], match_lengths[start], *item_location)
            )
        sizes = (end - start for start, end in pairwise(shard.offsets))
        return list(zip(matches, map(list, item_ids), sizes, strict=True))

    def _intervals(
        self,
        shard: TokenizedTexts,
        symbols: np.ndarray,
        suffix_array: np.ndarray,
        min_lengths: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (length, suffixes, lows, highs) in order of increasing match length.

        `suffixes` are the benchmark suffixes with a match of that length, and [low, high) is each
        one's interval in `suffix_array`. Matches shorter than `min_lengths[suffix]` are omitted.
        """
        shard_word_ids = pc.index_in(
            self.words.vocabulary.to_arrow(), shard.vocabulary.to_arrow()
        )
        query = (
            shard_word_ids.fill_null(len(shard.vocabulary)).to_numpy()[self.words.ids]
            + 1
        )
        item_ends = self.words.offsets[1:][offsets_to_segment_ids(self.words.offsets)]
        suffixes = np.flatnonzero(item_ends - np.arange(len(item_ends)) >= min_lengths)
        lows, highs = np.searchsorted(
            symbols[suffix_array], [query[suffixes], query[suffixes] + 1]
        )
        length = 1
        while len(suffixes):
            is_match = (lows < highs) & (length >= min_lengths[suffixes])
            yield length, suffixes[is_match], lows[is_match], highs[is_match]
            can_extend = (lows < highs) & (suffixes + length < item_ends[suffixes])
            suffixes = suffixes[can_extend]
            lows = lows[can_extend]
            highs = highs[can_extend]
            lows = _bisect_left(
                symbols[length:], suffix_array, lows, highs, query[suffixes + length]
            )
            highs = _bisect_left(
                symbols[length:],
                suffix_array,
                lows,
                highs,
                query[suffixes + length] + 1,
            )
            length += 1


def _bisect_left(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the first index in each suffix array interval whose symbol is >= its target."""
    lows, highs = lows.copy(), highs.copy()
    active = np.flatnonzero(lows < highs)
    while len(active):
        midpoints = (lows[active] + highs[active]) // 2
        is_below = symbols[suffix_array[midpoints]] < targets[active]
        lows[active[is_below]], highs[active[~is_below]] = (
            midpoints[is_below] + 1,
            midpoints[~is_below],
        )
        active = active[lows[active] < highs[active]]
    return lows
