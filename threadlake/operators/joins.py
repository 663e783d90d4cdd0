"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from threadlake.runtime.scratch import stage
from threadlake.runtime.sizing import fits_broadcast, get_shuffle_partitions

# Keys with fewer rows than this are never worth salting.
MIN_HOT_ROWS = 1_000

# Maximum size, in 64-bit words, of the bitmap that `may_match` broadcasts.
_BITMAP_WORDS = 1 << 20

_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to `lookup_df`, which must have few rows per key.

    `lookup_df` is broadcast if it is small enough. Otherwise hot keys are detected first, their
    rows are salted across all partitions and the matching lookup rows are replicated for each
    salt. The result is the same as that of a plain join.

    Pass `keys_from` to count keys in a cheaper DataFrame with the same keys. `weight` optionally
    names a column in it that holds the number of rows each of its rows represents.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(
            f"how must be one of {', '.join(_SALTABLE_JOIN_TYPES)}, not {how!r}"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)

    num_partitions = get_shuffle_partitions(rows.sparkSession)
    is_hot = detect_hot_keys(
        rows if keys_from is None else keys_from, keys, num_partitions, weight
    )
    return salted_join(rows, lookup_df, keys, how, is_hot)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Join `rows` to `lookup_df`, salting the keys that match `is_hot` across all partitions."""
    if is_hot is None:
        return rows.join(lookup_df, list(keys), how)
    num_salts = when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
    # Salting by input partition id spreads even identical rows and is stable across task retries.
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def stage_for_lookup(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Stage `rows` if a `lookup` against `lookup_df` would otherwise recompute them."""
    return rows if fits_broadcast(lookup_df) else stage(rows)


def may_match(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `may_match` flag that is true for every row whose keys appear in `other`.

    Uses a bounded-size bitmap as a single-hash Bloom filter, so false positives are possible but
    false negatives are not. `rows` is not shuffled.
    """
    key_hash = xxhash64(*keys)
    word = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit = pmod(key_hash, lit(64))
    mask = call_function("shiftleft", lit(1).cast("long"), bit.cast("int"))
    bitmap = other.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    joined = rows.join(broadcast(bitmap), word == col("_word"), "left")
    is_set = coalesce(col("_bits").bitwiseAND(mask) != 0, lit(False))
    return joined.withColumn("may_match", is_set).drop("_word", "_bits")


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int, weight: str | None = None
) -> Column | None:
    """Return a predicate that matches hot keys, or None if there are none.

    A key is hot if its row count exceeds both half the average partition size and `MIN_HOT_ROWS`.
    There are at most `2 * num_partitions` such keys, and only their hashes are collected.
    """
    key_hash = xxhash64(*keys)
    row_count = count("*") if weight is None else F.sum(weight)
    counts = rows.groupBy(key_hash.alias("digest")).agg(row_count.alias("count"))
    threshold = counts.agg(
        greatest(F.sum("count") / (2 * num_partitions), lit(MIN_HOT_ROWS))
    ).scalar()
    hot_hashes = [
        row.digest for row in counts.filter(col("count") > threshold).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def join_endpoint_details(
    edges: DataFrame, details: DataFrame, how: str = "left", key: str = "id"
) -> DataFrame:
    """Join `details` to both endpoints of each edge, as `source_*` and `target_*` columns."""
    enriched = edges
    for endpoint in ("source", "target"):
        aliases = [
            endpoint if name == key else f"{endpoint}_{name}"
            for name in details.columns
        ]
        enriched = lookup(
            enriched, details.toDF(*aliases), endpoint, how, keys_from=edges
        )
    added_cols = [name for name in enriched.columns if name not in edges.columns]
    return enriched.select(*edges.columns, *added_cols)


def with_group_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    max_groups: int,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without a whole group in one task.

    The aggregates are broadcast if `max_groups` rows of them would fit. Otherwise each group is
    salted by row `id` and its aggregates are replicated only for the salts that occur in it.
    Neither strategy runs a job to detect hot groups, so this is suitable for use inside loops.
    """
    totals = rows.groupBy(*group_cols).agg(*agg_exprs)
    if fits_broadcast(totals, max_rows=max_groups):
        return rows.join(broadcast(totals), list(group_cols))
    num_salts = lit(get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("_salt", pmod(xxhash64("id"), num_salts))
    replicated = (
        salted.select(*group_cols, "_salt").distinct().join(totals, list(group_cols))
    )
    return salted.join(replicated, [*group_cols, "_salt"]).drop("_salt")
