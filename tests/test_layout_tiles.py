"""Compare the layout's repulsive forces computed per tile with those computed over full grids."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal
from tests.metrics import measure_usage
from threadlake.graph import layout
from threadlake.runtime.scratch import stage

NUM_NODES = 3000


@pytest.mark.parametrize("width", [4.0, 0.001])
def test_tiled_repulsive_forces_match_untiled(spark, without_broadcasts, width):
    position_exprs = (
        f"rand({seed}) * {width} AS {axis}" for seed, axis in enumerate("xy")
    )
    attribute_exprs = "id % 2 AS plane", f"2 / {NUM_NODES} AS mass", "3 AS step"
    state_df = stage(
        spark.range(NUM_NODES).selectExpr("id", *attribute_exprs, *position_exprs)
    )
    cell_sizes = [1 / 2**level for level in range(12)]
    untiled_df = layout._compute_repulsive_forces(
        state_df, NUM_NODES, dict.fromkeys(cell_sizes, NUM_NODES), []
    )
    tiled_df = layout._compute_repulsive_forces(
        state_df, NUM_NODES, {cell_sizes[0]: NUM_NODES}, cell_sizes[1:]
    )

    assert_rows_equal(
        layout._update_positions(tiled_df), layout._update_positions(untiled_df)
    )
    if width > 1:
        tiled_shuffle_bytes = measure_usage(spark, lambda: tiled_df).shuffled_bytes
        assert (
            tiled_shuffle_bytes
            < measure_usage(spark, lambda: untiled_df).shuffled_bytes / 3
        )
