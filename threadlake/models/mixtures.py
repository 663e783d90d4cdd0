"""Latent Dirichlet allocation on bags of items, such as a message's terms or a member's emojis.

The model is a distributed table with one row per item and is never loaded whole into one process.
Bags are partitioned into blocks of bounded size. In each iteration, a block receives the weights of
only its own items and computes each item's component responsibilities with the zero-order collapsed
update (CVB0) of Asuncion, Welling, Smyth and Teh (2009). The responsibilities are then aggregated
into the next model.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from threadlake.graph.adjacency import fixed_shuffle_partitions
from threadlake.runtime.scratch import stage
from threadlake.runtime.session import cached
from threadlake.runtime.sizing import estimate_partition_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A fit has converged when an iteration raises the mean log-likelihood per item by less than this.
TOLERANCE = 0.003

_ITEMS_PER_BLOCK = 250_000
_UPDATES_PER_BAG = 5

# Sparse Dirichlet priors: few components per bag and few items per component.
_BAG_PRIOR = 0.1
_ITEM_PRIOR = 0.01


@dataclass(frozen=True)
class MixtureModel:
    """A fitted LDA model. `weights` has a row per `item` and a probability column per component."""

    weights: DataFrame

    @classmethod
    def from_table(cls, table: DataFrame) -> MixtureModel:
        """Build a model from the output of `to_table`."""
        components = range((table.agg(F.max("component")).first()[0] or 0) + 1)
        weights = (
            table.groupBy("item").pivot("component", list(components)).sum("weight")
        )
        return cls(weights.toDF("item", *_component_columns(len(components))))

    def to_table(self) -> DataFrame:
        """Return the model as (component, item, weight) rows."""
        entries = posexplode(array(*self.weights.columns[1:])).alias(
            "component", "weight"
        )
        return self.weights.select("item", entries).select(
            "component", "item", "weight"
        )

    def blend(self, df: DataFrame, bag_col: str) -> DataFrame:
        """Replace the non-empty arrays in `bag_col` with `blend`, their component proportions.

        Out-of-vocabulary items get the same weight in every component.
        """

        def infer_proportions(bags: pa.Table, weights: pa.Table) -> pa.Table:
            _, _, responsibilities, starts = _compute_responsibilities(
                bags[bag_col], weights
            )
            totals = np.add.reduceat(responsibilities, starts, axis=1, dtype=np.float64)
            proportions = (totals / totals.sum(axis=0)).T
            offsets = np.arange(
                0, proportions.size + 1, proportions.shape[1], dtype=np.int32
            )
            proportion_lists = pa.ListArray.from_arrays(offsets, proportions.ravel())
            return bags.drop_columns([bag_col, "block"]).append_column(
                "blend", proportion_lists
            )

        schema = (
            df.drop(bag_col).withColumn("blend", lit(None).cast("array<double>")).schema
        )
        with _partition_into_blocks(df, bag_col) as blocks:
            return stage(
                blocks.meet(self.weights).applyInArrow(infer_proportions, schema)
            )


def fit_mixture(
    df: DataFrame,
    bag_col: str,
    num_components: int,
    tolerance: float = TOLERANCE,
    seed: int = 7,
) -> MixtureModel:
    """Fit an LDA model to the non-empty string arrays in `bag_col`, iterating until convergence."""
    names = _component_columns(num_components)

    def compute_expected_counts(bags: pa.Table, weights: pa.Table) -> pa.Table:
        item_indices, likelihoods, responsibilities, _ = _compute_responsibilities(
            bags[bag_col], weights
        )
        sums = [
            np.bincount(item_indices, values, len(weights))
            for values in (*responsibilities, np.log(likelihoods))
        ]
        return pa.table([weights["item"], *sums], names=["item", *names, "fit"])

    schema = ", ".join(["item string", *(f"{name} double" for name in (*names, "fit"))])
    smoothed_sums = [(F.sum(name) + _ITEM_PRIOR).alias(name) for name in names]
    # Initialise each component with a non-uniform pseudo-random weight for every item.
    initial_weights = [
        exp(xxhash64("item", lit(f"{name} {seed}")) / 2.0**63).alias(name)
        for name in names
    ]
    with _partition_into_blocks(df.select(bag_col), bag_col) as blocks:
        weights, _ = _normalise_counts(
            blocks.needs.select("item").distinct().select("item", *initial_weights),
            names,
        )
        prev_log_likelihood, prev_gain = -math.inf, math.inf
        for iteration in count(1):
            counts = (
                blocks.meet(weights)
                .applyInArrow(compute_expected_counts, schema)
                .groupBy("item")
            )
            weights, totals = _normalise_counts(
                counts.agg(*smoothed_sums, F.sum("fit").alias("fit")), names
            )
            log_likelihood = (totals["fit"] or 0) / max(blocks.items, 1)
            # Do not stop while gains are small but growing, as when the components first separate.
            if iteration > 2 and log_likelihood - prev_log_likelihood <= min(
                tolerance, max(prev_gain, 0)
            ):
                return MixtureModel(weights)
            prev_log_likelihood, prev_gain = (
                log_likelihood,
                log_likelihood - prev_log_likelihood,
            )


def _component_columns(num_components: int) -> list[str]:
    return [f"component_{index}" for index in range(num_components)]


def _normalise_counts(
    counts: DataFrame, names: list[str]
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return each component's counts as probabilities, and the total of every numeric column."""
    counts = stage(counts)
    totals = (
        counts.agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
        .first()
        .asDict()
    )
    divisors = lit([totals[name] or 1.0 for name in names])
    probabilities = zip_with(
        array(*names), divisors, lambda value, total: value / total
    )
    normalised = counts.select("item", probabilities.alias("shares"))
    columns = (col("shares")[index].alias(name) for index, name in enumerate(names))
    return normalised.select("item", *columns), totals


@dataclass(frozen=True)
class _BlockedCorpus:
    """A corpus partitioned into blocks.

    `bags` holds the rows with their `block`, `needs` lists the distinct items in each block, and
    `items` is the total number of item occurrences.
    """

    bags: DataFrame
    needs: DataFrame
    items: int

    def meet(self, weights: DataFrame) -> PandasCogroupedOps:
        """Cogroup each block with the weights of its items.

        Even the most frequent item has only one row per block, which limits join skew.
        """
        block_weights = self.needs.join(weights, "item", "left").fillna(1.0)
        return self.bags.groupBy("block").cogroup(block_weights.groupBy("needed_by"))


@contextmanager
def _partition_into_blocks(df: DataFrame, bag_col: str) -> Iterator[_BlockedCorpus]:
    spark = df.sparkSession
    df = stage(df.withColumn("block", xxhash64(monotonically_increasing_id())))
    num_items = df.agg(F.sum(size(bag_col))).first()[0] or 0
    num_partitions = estimate_partition_count(spark, num_items)
    num_blocks = max(2 * num_partitions, math.ceil(num_items / _ITEMS_PER_BLOCK))
    bags = df.withColumn("block", pmod("block", lit(num_blocks)))
    block_items = bags.select(
        explode(bag_col).alias("item"), col("block").alias("needed_by")
    ).distinct()
    with (
        fixed_shuffle_partitions(spark, num_partitions),
        cached(bags.repartition(num_partitions, "block")) as cached_bags,
        cached(block_items.repartition(num_partitions, "item")) as cached_block_items,
    ):
        yield _BlockedCorpus(cached_bags, cached_block_items, num_items)


def _compute_responsibilities(
    bags: pa.ChunkedArray, weights: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return each item occurrence's row in `weights`, likelihood and component responsibilities.

    The fourth array holds the start offset of each bag.
    """
    sizes = pc.list_value_length(bags).to_numpy()
    starts = np.cumsum(sizes) - sizes
    item_indices = pc.index_in(pc.list_flatten(bags), weights["item"]).to_numpy()
    columns = weights.drop_columns(["item", "needed_by"]).columns
    item_probs = np.array([column.to_numpy() for column in columns], np.float32).take(
        item_indices, axis=1
    )
    responsibilities = item_probs / item_probs.sum(axis=0)
    for _ in range(_UPDATES_PER_BAG):
        other_counts = (
            np.add.reduceat(responsibilities, starts, axis=1).repeat(sizes, axis=1)
            - responsibilities
            + _BAG_PRIOR
        )
        responsibilities = item_probs * other_counts
        normaliser = responsibilities.sum(axis=0)
        responsibilities /= normaliser
    return item_indices, normaliser / other_counts.sum(axis=0), responsibilities, starts
