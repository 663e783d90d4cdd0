"""Force-directed graph layout (based on Fruchterman and Reingold, 1991).

Edges attract their endpoints and all nodes repel each other. Instead of being computed pairwise,
repulsion is approximated with multi-resolution grids: each cell repels its nodes from their
centroid in proportion to its density. Two nodes share the cells that are wider than the distance
between them, so their repulsion summed over all grids decays with distance as required.

Forces only refine a layout locally, so the initial positions already capture the global structure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    explode,
    expr,
    sqrt,
    xxhash64,
)

from threadlake.graph.adjacency import (
    Adjacency,
    adjacency,
    symmetrize_edges,
    is_self_loop,
)
from threadlake.graph.pivots import compute_pivot_positions
from threadlake.operators.joins import MIN_HOT_ROWS, detect_hot_keys, with_group_totals
from threadlake.runtime.scratch import checkpoint, stage
from threadlake.runtime.sizing import fits_broadcast, get_shuffle_partitions

# A layout has converged when the mean displacement is at most this fraction of the node spacing.
TOLERANCE = 0.05

_AXES = ("x", "y")
_NODE_ATTRIBUTES = ("plane", "mass", "step")

_CELL_AGGREGATES = {
    "density": "sum(mass / (side * side))",
    "centre_x": "avg(x)",
    "centre_y": "avg(y)",
}

# Maximum number of cell aggregates to broadcast per iteration.
_MAX_BROADCAST_CELLS = 1 << 16

# Attraction to the origin, relative to that of one edge. Stops disconnected components drifting off.
_GRAVITY = 0.1

# Cell size of the coarsest grid, and maximum displacement in the first iteration. A finished layout
# is about two units wide.
_MAX_CELL_SIZE = 4.0
_INITIAL_STEP_SIZE = 0.3

# The step size is multiplied by this factor after each iteration.
_COOLING_FACTOR = 0.8

# Fraction of the displacement applied per iteration. At 1, adjacent nodes would swap positions.
_RELAXATION_FACTOR = 0.7

# A checkpoint inherits the planner's size estimate, which is squared by every iteration.
# Materializing to a table resets it.
_STEPS_PER_MATERIALIZATION = 7


def force_layout(
    edges: DataFrame, tolerance: float = TOLERANCE, seed: int = 7
) -> DataFrame:
    """Return (drawing, node, x, y) for every node in undirected (drawing, source, target) edges.

    Each `drawing` is laid out independently around the origin. A self-loop only adds its node to
    the graph.
    """
    edges = stage(edges.select("drawing", "source", "target"))
    endpoints = edges.select(
        "drawing", explode(array("source", "target")).alias("node")
    )
    # Key nodes by a numeric hash. A collision only places two nodes at the same position.
    nodes = stage(endpoints.distinct().withColumn("id", xxhash64("drawing", "node")))
    node_count = nodes.count()
    endpoint_ids = (
        xxhash64("drawing", endpoint).alias(endpoint)
        for endpoint in ("source", "target")
    )
    arcs = symmetrize_edges(edges.filter(~is_self_loop()).select(*endpoint_ids))
    state = stage(
        _initialize_state(
            nodes.join(compute_pivot_positions(arcs, nodes, seed), "id"),
            node_count,
            seed,
        )
    )
    coarse_grids, fine_grids = _plan_grids(state, node_count)

    with adjacency(arcs) as graph:
        for step in count(1):
            next_state = _update_positions(
                _compute_repulsive_forces(
                    state, node_count, coarse_grids, fine_grids
                ).union(_compute_attractive_forces(graph, state))
            )
            state = (
                checkpoint(next_state)
                if step % _STEPS_PER_MATERIALIZATION
                else stage(next_state)
            )
            mean_displacements = state.groupBy("plane").agg(
                avg("travel").alias("travel")
            )
            if not mean_displacements.agg(bool_or(col("travel") > tolerance)).first()[
                0
            ]:
                return nodes.join(state, "id").select("drawing", "node", *_AXES)


def _initialize_state(positions: DataFrame, node_count: int, seed: int) -> DataFrame:
    """Build the initial state of each node. Masses sum to 1 per drawing, which is keyed by `plane`.

    Each connected component gets an area proportional to its mass, at a random offset. Jitter
    separates nodes that have identical distances to all pivots. The iteration number is stored in
    the `step` column so that all iterations reuse the same generated code.
    """
    mass = (1 / F.count("*")).alias("mass")
    weighted_nodes = with_group_totals(
        stage(positions), ["drawing"], [mass], node_count
    )
    weighted_nodes = weighted_nodes.withColumn(
        "radius", sqrt(col("part_size") * col("mass"))
    )

    def position_expr(axis: str) -> str:
        offset, jitter = (
            f"xxhash64({key}, '{axis}{seed}') / pow(2, 63)" for key in ("part", "id")
        )
        return f"{axis} * radius * 0.7D + (1 - radius) * {offset} + sqrt(mass) * {jitter} AS {axis}"

    plane_expr = "xxhash64(drawing) AS plane"
    return weighted_nodes.selectExpr(
        "id", plane_expr, "mass", "0 AS step", *map(position_expr, _AXES)
    )


def _plan_grids(
    state: DataFrame, node_count: int
) -> tuple[dict[float, int], list[float]]:
    """Return {cell size: cell count} for the broadcastable grids, and the remaining cell sizes."""
    cell_sizes = [
        _MAX_CELL_SIZE / 2**level
        for level in range(math.ceil(math.log(node_count + 1, 4)) + 7)
    ]
    drawing_count = state.select("plane").distinct().count()
    totals_template = state["id", "mass", *_AXES]
    coarse_grids: dict[float, int] = {}
    for cell_size in cell_sizes:
        cell_count = min(
            node_count, drawing_count * int(_MAX_CELL_SIZE / cell_size + 1) ** 2
        )
        total_cells = sum(coarse_grids.values()) + cell_count
        if coarse_grids and (
            total_cells > _MAX_BROADCAST_CELLS
            or not fits_broadcast(totals_template, total_cells)
        ):
            break
        coarse_grids[cell_size] = cell_count
    return coarse_grids, cell_sizes[len(coarse_grids) :]


def _compute_repulsive_forces(
    state: DataFrame,
    node_count: int,
    coarse_grids: dict[float, int],
    fine_grids: Sequence[float],
) -> DataFrame:
    """Return one row per node and grid, with the repulsive force from the node's cell."""
    cell_dfs = [
        _with_cell_totals(
            _assign_cells(state, list(coarse_grids)), sum(coarse_grids.values())
        )
    ]
    if fine_grids:
        cell_dfs += _aggregate_cells_by_tile(state, node_count, fine_grids)
    force_exprs = [
        f"density * ({axis} - centre_{axis}) AS force_{axis}" for axis in _AXES
    ]
    forces = (
        df.selectExpr("id", *_NODE_ATTRIBUTES, *_AXES, *force_exprs, "0 AS edges")
        for df in cell_dfs
    )
    return reduce(DataFrame.union, forces)


def _aggregate_cells_by_tile(
    state: DataFrame, node_count: int, cell_sizes: Sequence[float]
) -> Iterator[DataFrame]:
    """Yield nodes with their fine-grid cell aggregates, without shuffling a row per node and grid.

    A cell belongs to the tile that contains its corner. Each node is shuffled to the tiles of its
    cells (at most four) and only then exploded to one row per grid. Skewed tiles are aggregated by
    cell instead.
    """

    def tile_expr(cell_size: str) -> str:
        corners = (
            f"({_cell_index_expr(axis, cell_size)} - {_shift(axis, cell_size)}) * {cell_size}"
            for axis in _AXES
        )
        return f"xxhash64(plane, {', '.join(f'floor({corner} / {2 * cell_sizes[0]}D)' for corner in corners)})"

    def assign_cells_in_tile(nodes: DataFrame) -> DataFrame:
        return _assign_cells(nodes, cell_sizes).filter(f"tile = {tile_expr('side')}")

    tile_exprs = ", ".join(tile_expr(f"{cell_size}D") for cell_size in cell_sizes)
    tiled_nodes = state.selectExpr(
        "*", f"explode(array_distinct(array({tile_exprs}))) AS tile"
    )
    num_partitions = get_shuffle_partitions(state.sparkSession)
    is_hot_tile = (
        detect_hot_keys(tiled_nodes, ["tile"], num_partitions)
        if node_count > MIN_HOT_ROWS
        else None
    )
    if is_hot_tile is not None:
        yield _with_cell_totals(
            assign_cells_in_tile(tiled_nodes.filter(is_hot_tile)),
            node_count * len(cell_sizes),
        )
        tiled_nodes = tiled_nodes.filter(~is_hot_tile)
    cell_window = Window.partitionBy("cell", "tile")
    totals = {
        name: expr(agg_expr).over(cell_window)
        for name, agg_expr in _CELL_AGGREGATES.items()
    }
    yield assign_cells_in_tile(
        tiled_nodes.repartition(num_partitions, "tile")
    ).withColumns(totals)


def _shift(axis: str, cell_size: str) -> str:
    """Return SQL for a random grid offset that changes each iteration to avoid grid artifacts."""
    return f"xxhash64(step, {cell_size}, '{axis}') / pow(2, 64)"


def _cell_index_expr(axis: str, cell_size: str) -> str:
    return f"floor({axis} / {cell_size} + {_shift(axis, cell_size)})"


def _assign_cells(nodes: DataFrame, cell_sizes: Sequence[float]) -> DataFrame:
    size_literals = ", ".join(f"{cell_size}D" for cell_size in cell_sizes)
    index_exprs = ", ".join(_cell_index_expr(axis, "side") for axis in _AXES)
    return nodes.selectExpr("*", f"explode(array({size_literals})) AS side").selectExpr(
        "*", f"xxhash64(plane, side, {index_exprs}) AS cell"
    )


def _with_cell_totals(node_cells: DataFrame, max_cells: int) -> DataFrame:
    totals = [expr(agg_expr).alias(name) for name, agg_expr in _CELL_AGGREGATES.items()]
    return with_group_totals(node_cells, ["cell"], totals, max_cells)


def _compute_attractive_forces(graph: Adjacency, state: DataFrame) -> DataFrame:
    """Return one row per node and edge with the neighbour's position, in the repulsive force schema."""
    return graph.send(state).selectExpr(
        "target", *_NODE_ATTRIBUTES, "NULL", "NULL", *_AXES, "1"
    )


def _update_positions(forces: DataFrame) -> DataFrame:
    """Move each node towards its equilibrium position, capped by a decaying step size."""
    passthrough_exprs = [
        f"max({name}) AS {name}" for name in (*_NODE_ATTRIBUTES, *_AXES)
    ]
    displacement_exprs = [
        f"sum(force_{axis}) / (sum(edges) + {_GRAVITY}D) - max({axis}) AS way_{axis}"
        for axis in _AXES
    ]
    step_size = f"{_INITIAL_STEP_SIZE}D * pow({_COOLING_FACTOR}D, step)"
    scale = (
        f"least({_RELAXATION_FACTOR}D, try_divide({step_size}, hypot(way_x, way_y)))"
    )
    position_exprs = (f"{axis} + {scale} * way_{axis} AS {axis}" for axis in _AXES)
    displacements = forces.groupBy("id").agg(
        *map(expr, passthrough_exprs + displacement_exprs)
    )
    distance_expr = f"{scale} * hypot(way_x, way_y) / sqrt(mass) AS travel"
    return displacements.selectExpr(
        "id", "plane", "mass", "step + 1 AS step", *position_exprs, distance_expr
    )
