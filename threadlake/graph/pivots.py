"""Initial graph layout from distances to a few pivot nodes (Pivot MDS; Brandes and Pich, 2006)."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr

from threadlake.graph.adjacency import adjacency, add_self_loops
from threadlake.operators.joins import lookup
from threadlake.runtime.scratch import stage

_PIVOT_COLUMNS = tuple(f"pivot_{index}" for index in range(16))

# The hop count is packed into this many low bits, below the pivot's random priority, so a single
# `min` selects both the pivot and the distance to it.
_HOP_BITS = 22
_STEPS_PER_MATERIALIZATION = 8


def compute_pivot_positions(arcs: DataFrame, nodes: DataFrame, seed: int) -> DataFrame:
    """Return each `id` with its connected component (`part`), `part_size` and centred `x` and `y`.

    The coordinates are the top two principal components of the centred, squared hop distances to
    the component's random pivots, scaled to a mean squared radius of 1. `arcs` must contain every
    edge in both directions.
    """
    mean_square = expr(" + ".join(f"{name} * {name}" for name in _PIVOT_COLUMNS)) / len(
        _PIVOT_COLUMNS
    )
    distances = _compute_pivot_distances(arcs, nodes, seed).withColumn(
        "mean", mean_square
    )
    distances = distances.selectExpr(
        "id", "part", *(f"{name} * {name} - mean AS {name}" for name in _PIVOT_COLUMNS)
    )
    pivot_pairs = list(combinations_with_replacement(_PIVOT_COLUMNS, 2))
    moments = distances.groupBy("part").agg(
        count("*").alias("part_size"),
        expr(f"array({', '.join(f'avg({name})' for name in _PIVOT_COLUMNS)}) AS means"),
        expr(
            f"array({', '.join(f'sum({a} * {b}) / count(*)' for a, b in pivot_pairs)}) AS products"
        ),
    )
    components = stage(moments.withColumn("axes", _principal_axes()).drop("products"))

    def project(axis: int) -> Column:
        terms = (
            f"({name} - means[{index}]) * axes[{axis * len(_PIVOT_COLUMNS) + index}]"
            for index, name in enumerate(_PIVOT_COLUMNS)
        )
        return expr(" + ".join(terms))

    joined = lookup(
        distances, components, "part", keys_from=components, weight="part_size"
    )
    return joined.select(
        "id", "part", "part_size", project(0).alias("x"), project(1).alias("y")
    )


def _compute_pivot_distances(arcs: DataFrame, nodes: DataFrame, seed: int) -> DataFrame:
    """Select random pivots per component and compute hop distances to them in one traversal."""
    priority_mask = 2**63 - 2**_HOP_BITS
    priority_exprs = (
        f"xxhash64(id, '{name} {seed}') & {priority_mask} AS {name}"
        for name in _PIVOT_COLUMNS
    )
    state = nodes.selectExpr("id", *priority_exprs)
    new_values = [f"min({name} + if(source = target, 0, 1))" for name in _PIVOT_COLUMNS]
    old_values = [
        f"min({name}) FILTER (WHERE source = target)" for name in _PIVOT_COLUMNS
    ]
    agg_exprs = [
        expr(f"{value} AS {name}") for value, name in zip(new_values, _PIVOT_COLUMNS)
    ]
    changed = expr(
        " OR ".join(f"{new} < {old}" for new, old in zip(new_values, old_values))
    )
    with adjacency(add_self_loops(arcs, nodes)) as graph:
        while True:
            for _ in range(_STEPS_PER_MATERIALIZATION - 1):
                state = graph.gather(state, *agg_exprs)
            state = stage(graph.gather(state, *agg_exprs, changed.alias("changed")))
            if state.filter("changed").isEmpty():
                break
    distance_exprs = (
        f"CAST({name} % {1 << _HOP_BITS} AS DOUBLE) AS {name}"
        for name in _PIVOT_COLUMNS
    )
    return state.selectExpr(
        "id", f"shiftright({_PIVOT_COLUMNS[0]}, {_HOP_BITS}) AS part", *distance_exprs
    )


def _principal_axes() -> Column:
    num_pivots = len(_PIVOT_COLUMNS)

    def compute_axes(means: pa.Array, products: pa.Array) -> pa.Array:
        centroids = means.flatten().to_numpy().reshape(-1, num_pivots)
        moments = np.zeros((len(centroids), num_pivots, num_pivots))
        moments[:, *np.triu_indices(num_pivots)] = (
            products.flatten().to_numpy().reshape(len(centroids), -1)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments - centroids[:, :, None] * centroids[:, None], "U"
        )
        # The variance of squared distances scales with the fourth power of the axis length.
        lengths = np.maximum(eigenvalues[:, None, -2:], 1e-6) ** 0.25
        scaled_axes = (
            eigenvectors[:, :, -2:]
            / lengths
            / np.linalg.norm(lengths, axis=2, keepdims=True)
        )
        stacked_axes = np.hstack([scaled_axes[:, :, 1], scaled_axes[:, :, 0]])
        return pa.array(stacked_axes.tolist(), pa.list_(pa.float64()))

    return arrow_udf(compute_axes, "array<double>")("means", "products")
