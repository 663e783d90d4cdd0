"""Test the shuffle volume of reach estimation."""

from __future__ import annotations

from tests.metrics import measure_usage
from threadlake.graph.reach import SKETCH_BITS, estimate_reach
from threadlake.runtime.scratch import stage


def test_sketch_shuffle_size_is_bounded_regardless_of_node_degree(
    spark, without_broadcasts
):
    num_nodes = 2000
    endpoint_exprs = (
        f"pmod(hash(id, '{column}'), {num_nodes}) AS {column}"
        for column in ("source", "target")
    )
    edges_df = stage(
        spark.range(24 * num_nodes)
        .selectExpr(*endpoint_exprs)
        .filter("source < target")
        .distinct()
    )
    usage = measure_usage(spark, lambda: estimate_reach(edges_df))
    assert usage.shuffled_bytes < 4 * num_nodes * 2**SKETCH_BITS
