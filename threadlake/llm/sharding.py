"""Uniform random shuffle into exact-size shards using a communication matrix (Gustedt, 2003)."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from threadlake.runtime.scratch import stage
from threadlake.runtime.sizing import get_shuffle_partitions

# Size limit for the broadcast matrix. Partitions share matrix rows if it would be exceeded.
MAX_MATRIX_CELLS = 1 << 22

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, max_cells: int = MAX_MATRIX_CELLS
) -> DataFrame:
    """Assign each row a random `shard` and a `slot` within that shard, both zero-based.

    Every permutation of the rows is equally likely, and the first `count % num_shards` shards get
    one extra row. Each partition is permuted and split according to its row of a randomly sampled
    partition-to-shard matrix. After one exchange, each shard is permuted again.

    The assignment ignores column values, so nulls, duplicates and hot keys need no special
    handling. With fewer rows than shards, the trailing shards are empty. The result is
    deterministic for a given seed and input partitioning. Empty input returns an empty DataFrame,
    and existing `shard` and `slot` columns are replaced.
    """
    if not 1 <= num_shards <= max_cells:
        raise ValueError(f"shards must be between 1 and {max_cells}")
    df = df.drop("shard", "slot")
    payload_cols = [f"column_{i}" for i in range(len(df.columns))]
    sort_key = _random_key(seed, "before", monotonically_increasing_id())
    permuted = df.toDF(*payload_cols).sortWithinPartitions(sort_key)
    # Materialise the row ids (`ticket`) so they stay stable when downstream tasks are retried.
    indexed = stage(permuted.withColumn("ticket", monotonically_increasing_id()))
    ranked, source_sizes = _assign_sources(indexed, max_cells // num_shards, seed)
    sharded = _assign_shards(ranked, source_sizes, num_shards, seed)
    numbered = _add_row_numbers(
        sharded, "shard", num_shards, _random_key(seed, "after", col("ticket")), "slot"
    )
    return numbered.select(*payload_cols, "shard", "slot").toDF(
        *df.columns, "shard", "slot"
    )


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> None:
    """Shuffle `df` and write Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded = shuffle_into_shards(df, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(output_dir)


def sample_communication_matrix(
    partition_sizes: Sequence[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard under a uniform shuffle."""
    rng = np.random.default_rng(seed % 2**64)
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    remaining_capacity = base_size + (np.arange(num_shards) < remainder)
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for shard_counts, size in zip(matrix, partition_sizes, strict=True):
        shard_counts += _sample_hypergeometric(rng, remaining_capacity, size)
        remaining_capacity -= shard_counts
    return matrix


def _sample_hypergeometric(
    rng: np.random.Generator, population_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return per-category counts for `sample_size` items drawn without replacement.

    NumPy's multivariate hypergeometric sampler is limited to populations below 10^9. Here, items
    are added to or removed from the sample independently until it has the requested size. All
    items are treated symmetrically, so every subset of that size is equally likely.
    """
    sample_counts = np.zeros_like(population_counts)
    while deficit := sample_size - sample_counts.sum():
        pool = population_counts - sample_counts if deficit > 0 else sample_counts
        sample_counts += np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sample_counts


def _random_key(seed: int, salt: str, row_id: Column) -> Column:
    """Hash `row_id` with the seed and salt into a pseudorandom 63-bit sort key."""
    return shiftrightunsigned(xxhash64(lit(f"{salt} {seed}"), row_id), 1)


def _assign_sources(
    indexed: DataFrame, max_sources: int, seed: int
) -> tuple[DataFrame, dict[int, int]]:
    """Add `source` (the matrix row) and a random `rank` within it, and return the source sizes.

    Normally each partition is one source. With more than `max_sources` partitions, several share a
    source and are permuted together. This costs an extra exchange but keeps the work distributed
    across all tasks.
    """
    partition_id = shiftright("ticket", _ROW_BITS)
    with_source = indexed.withColumn("source", partition_id % max_sources)
    agg_exprs = count("*").alias("size"), F.max(partition_id).alias("last")
    source_stats = sorted(with_source.groupBy("source").agg(*agg_exprs).collect())
    if any(row.last >= max_sources for row in source_stats):
        ranked = _add_row_numbers(
            with_source,
            "source",
            max_sources,
            _random_key(seed, "between", col("ticket")),
            "rank",
        )
    else:
        ranked = with_source.withColumn("rank", col("ticket") % (1 << _ROW_BITS))
    return ranked, {row.source: row.size for row in source_stats}


def _assign_shards(
    ranked: DataFrame, source_sizes: dict[int, int], num_shards: int, seed: int
) -> DataFrame:
    boundaries = (
        sample_communication_matrix(list(source_sizes.values()), num_shards, seed)
        .cumsum(axis=1)
        .tolist()
    )
    matrix_json = json.dumps(
        [
            {"source": source, "cuts": row}
            for source, row in zip(source_sizes, boundaries)
        ]
    )
    entries = from_json(
        lit(matrix_json), "array<struct<source: long, cuts: array<long>>>"
    )
    matrix_df = ranked.sparkSession.range(1, numPartitions=1).select(inline(entries))

    def binary_search_step(shard: Column, step: Column) -> Column:
        is_past_boundary = get("cuts", shard + step - 1) <= col("rank")
        return when(is_past_boundary, shard + step).otherwise(shard)

    step_sizes = lit([1 << bit for bit in reversed(range(num_shards.bit_length()))])
    shard = aggregate(step_sizes, lit(0), binary_search_step)
    return (
        ranked.join(broadcast(matrix_df), "source")
        .withColumn("shard", shard)
        .drop("cuts")
    )


def _add_row_numbers(
    df: DataFrame, group_col: str, num_groups: int, sort_key: Column, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by `sort_key`.

    Groups are bucketed by sort key range (`lane`) to spread the work across many tasks.
    """
    bucket_bits = (
        4 * get_shuffle_partitions(df.sparkSession) // num_groups
    ).bit_length()
    bucketed = df.withColumn("lot", sort_key).withColumn(
        "lane", shiftright("lot", 63 - bucket_bits)
    )
    bucket_cols = [group_col, "lane"]
    bucket_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("lane")
    ) - col("count")
    offsets_df = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, bucket_offset.alias("before"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*bucket_cols).orderBy("lot", "ticket")) - 1
    )
    numbered = bucketed.withColumn("place", index_in_bucket).join(
        offsets_df, bucket_cols, "left"
    )
    return numbered.select(
        *df.columns, (col("before") + col("place")).alias(output_col)
    )
