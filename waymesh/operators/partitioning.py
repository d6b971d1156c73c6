"""Graph partitioning into balanced regions with a small edge cut.

The network is coarsened to a fixed number of equally sized cells, the cell graph is partitioned, and the
result is refined node by node on the full network, so border resolution is independent of network size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr

from waymesh.functions.frames import union_all
from waymesh.functions.geodesy import z_order
from waymesh.functions.ragged import sizes_to_offsets, sizes_to_run_ids, concat_ranges
from waymesh.graph.blocks import (
    Blocks,
    Graph,
    to_bidirectional_arcs,
    get_distinct_nodes,
)
from waymesh.graph.components import component_labels, with_component_stats
from waymesh.graph.local import Block
from waymesh.operators.network import Network
from waymesh.operators.ordering import (
    latest_per_key,
    rank_rows,
    with_window_columns,
    slice_number_sql,
)
from waymesh.operators.skew import hot_keys, salted_join
from waymesh.session import run_concurrently
from waymesh.sources.scratch import stage, stage_measured

# Caps both dimensions of the cell graph's adjacency matrix, regardless of network size.
_MAX_CELLS = 2048
_CELLS_PER_REGION = 64
_DIRECTIONS = 24


def balanced_regions(network: Network, region_count: int, slack: float) -> DataFrame:
    """Return each network node with its `region`, the region's size, and its count of `cut_edges` to other regions.

    Refinement never grows a region to more than the fraction `slack` above the mean region size.
    """
    if not 1 <= region_count <= _MAX_CELLS:
        raise ValueError(f"regions must be from 1 to {_MAX_CELLS}")
    spark = network.nodes.sparkSession
    graph = Graph.of(network.edges(), ids_follow_place=True)
    located_nodes = network.places().join(
        get_distinct_nodes(graph.edges).toDF("node_id"), "node_id"
    )
    ranked, node_count = rank_rows(
        located_nodes.select("node_id", "lon", "lat", z_order().alias("spot")),
        ["spot", "node_id"],
        "rank",
    )
    cell_count = max(
        1,
        min(
            node_count,
            region_count * min(_CELLS_PER_REGION, _MAX_CELLS // region_count),
        ),
    )
    capacity = max(
        math.ceil(node_count / region_count),
        int((1 + slack) * node_count / region_count),
    )

    nodes = ranked.selectExpr(
        "node_id",
        "lon",
        "lat",
        f"{slice_number_sql('rank', node_count, cell_count)} AS cell",
    )
    centres = (
        expr(f"(min({axis}) + max({axis})) / 2 AS {axis}") for axis in ("lon", "lat")
    )
    cells = (
        nodes.groupBy("cell").agg(F.count("*").alias("size"), *centres).orderBy("cell")
    )
    cell_edges = (
        network.with_ends(graph.edges, nodes, "cell")
        .groupBy("src_cell", "dst_cell")
        .count()
    )
    cell_graph = run_concurrently(spark, cells.toArrow, cell_edges.toArrow)
    cell_regions = spark.createDataFrame(
        _partition_cells(*cell_graph, region_count, capacity)
    )
    nodes = nodes.join(broadcast(cell_regions), "cell").select(
        "node_id", "region", "room"
    )
    nodes = stage(
        _reassign_fragments(
            network, graph, nodes, largest=node_count // (4 * region_count)
        )
    )
    nodes = stage(_refine_borders(network, graph, nodes, capacity))

    cut = network.with_ends(graph.edges, nodes, "region").where(
        "src_region != dst_region"
    )
    cut_counts = (
        cut.selectExpr("explode(array(src, dst)) AS node_id")
        .groupBy("node_id")
        .agg(F.count("*").alias("cut_edges"))
    )
    with_sizes = nodes.join(
        broadcast(nodes.groupBy("region").agg(F.count("*").alias("region_size"))),
        "region",
    )
    return with_sizes.join(cut_counts, "node_id", "left").fillna({"cut_edges": 0})


def _reassign_fragments(
    network: Network, graph: Graph, nodes: DataFrame, largest: int
) -> DataFrame:
    """Reassign each small disconnected component to the region it shares most edges with, capacity permitting.

    Such a component has no edge to the rest of its own region, so each move can only reduce the edge cut.
    """
    internal = network.with_ends(graph.edges, nodes, "region").where(
        "src_region = dst_region"
    )
    components, _ = with_component_stats(
        nodes.withColumn("node", col("node_id")),
        component_labels(Graph.of(internal.select(*graph.edges.columns))),
    )
    components = stage(components)
    arcs = network.with_ends(
        to_bidirectional_arcs(graph.edges),
        components,
        "group_id",
        "group_size",
        "region",
        "room",
    )
    candidates = (
        arcs.where(f"src_group_size <= {largest} AND dst_group_size > {largest}")
        .groupBy(
            col("src_group_id").alias("group_id"),
            col("src_group_size").alias("size"),
            "dst_region",
            "dst_room",
        )
        .agg(F.count("*").alias("gain"))
    )
    moves = stage(
        latest_per_key(candidates, ["group_id"], ["gain", "dst_region"]).withColumn(
            "price", expr("size / gain")
        )
    )
    queued = with_window_columns(
        moves,
        "dst_region",
        ["price", "group_id"],
        split=bool(hot_keys(moves, "dst_region")),
        running={"arrivals": "size"},
    )
    reassigned = salted_join(
        components,
        queued.where("arrivals <= dst_room").select("group_id", "dst_region"),
        "group_id",
        how="left",
    )
    return reassigned.selectExpr("node_id", "coalesce(dst_region, region) AS region")


def _refine_borders(
    network: Network, graph: Graph, nodes: DataFrame, capacity: int
) -> DataFrame:
    """Reassign border nodes without increasing the edge cut, processing all blocks in parallel.

    A block moves only nodes whose edges are all local, and gets a quota of each region's spare capacity
    proportional to its share of that region's border. Moves therefore never conflict or exceed `capacity`.
    """
    blocks = Blocks(
        graph._replace(edges=stage(network.with_ends(graph.edges, nodes, "region")))
    )
    cut = blocks.edges.where("src_region != dst_region")
    borders = cut.selectExpr(
        "block", "explode(array(src_region, dst_region)) AS region"
    ).groupBy("block", "region")
    loads = broadcast(nodes.groupBy("region").agg(F.count("*").alias("load")))
    quota_sql = f"bigint(greatest({capacity} - load, 0) * (count / sum(count) OVER (PARTITION BY region))) AS room"
    quotas, metrics = stage_measured(
        borders.count().join(loads, "region").selectExpr("block", "region", quota_sql),
        blocks=collect_set("block"),
    )
    limits = union_all(
        blocks.members().where("is_port").select("block", "node"), quotas
    )
    moves = stage(
        blocks.solve(
            _refine_block_borders,
            "node_id BIGINT, moved_to INT",
            limits,
            metrics["blocks"],
        )
    )
    return nodes.join(moves, "node_id", "left").selectExpr(
        "node_id", "coalesce(moved_to, region) AS region"
    )


def _refine_block_borders(edges: pa.Table, limits: pa.Table) -> pa.Table:
    """Expand each region into neighbours with non-negative gain until a full pass no longer reduces the edge cut.

    Zero-gain moves let a border shift along streets of any length until two of them meet.
    """
    block = Block.of(edges)
    quotas = limits.filter(limits["room"].is_valid())
    quota = np.zeros(_MAX_CELLS, np.int64)
    quota[quotas["region"].to_numpy()] = quotas["room"].to_numpy()
    is_movable = ~block.marked(limits.filter(limits["node"].is_valid()))
    src = np.r_[block.src, block.dst]
    dst = np.r_[block.dst, block.src]
    initial_region = np.zeros(len(block.nodes), np.int32)
    initial_region[src] = np.r_[
        edges["src_region"].to_numpy(), edges["dst_region"].to_numpy()
    ]
    region = initial_region.copy()
    degree = np.bincount(src)
    adjacency = dst[np.argsort(src)]
    offsets = sizes_to_offsets(degree)

    def get_neighbours(nodes: np.ndarray) -> np.ndarray:
        return adjacency[concat_ranges(offsets[nodes], degree[nodes])]

    def expand_region(target: int) -> bool:
        frontier = dst[region[src] == target]
        improved = False
        while len(frontier):
            frontier = np.unique(
                frontier[is_movable[frontier] & (region[frontier] != target)]
            )
            index = sizes_to_run_ids(degree[frontier])
            adj_region = region[get_neighbours(frontier)]
            gain = np.bincount(index, adj_region == target) - np.bincount(
                index, adj_region == region[frontier][index]
            )
            selected = np.argsort(-gain, kind="stable")[
                : min(quota[target], np.count_nonzero(gain >= 0))
            ]
            moved = frontier[selected]
            np.add.at(quota, region[moved], 1)
            quota[target], region[moved], frontier = (
                quota[target] - len(moved),
                target,
                get_neighbours(moved),
            )
            # Moving two adjacent nodes together leaves their shared edge uncut, which neither gain accounts for.
            improved |= gain[selected].any() or np.isin(frontier, moved).any()
        return improved

    while sum(map(expand_region, sorted(quotas["region"].to_pylist()))):
        pass
    return pa.table(
        {
            "node_id": block.nodes[region != initial_region],
            "moved_to": region[region != initial_region],
        }
    )


def _partition_cells(
    cells: pa.Table, cell_edges: pa.Table, region_count: int, capacity: int
) -> pa.Table:
    """Assign each `cell` a `region` by recursive bisection, then greedy moves. `room` is the region's spare capacity."""
    size = cells["size"].to_numpy()
    centres = np.column_stack([cells["lon"], cells["lat"]])
    adjacency = np.zeros((len(size), len(size)))
    adjacency[cell_edges["src_cell"], cell_edges["dst_cell"]] = cell_edges["count"]
    adjacency = (adjacency + adjacency.T) * ~np.eye(len(size), dtype=bool)
    region = np.zeros(len(size), np.int32)

    def bisect(cell_ids: np.ndarray, first_region: int, count: int) -> None:
        region[cell_ids] = first_region
        if count > 1:
            split_at = round(len(cell_ids) * (count // 2) / count)
            angles = np.linspace(0, np.pi, _DIRECTIONS, endpoint=False)
            orders = (
                cell_ids[
                    np.argsort(
                        centres[cell_ids] @ [np.cos(angle), np.sin(angle)],
                        kind="stable",
                    )
                ]
                for angle in angles
            )
            best = min(
                orders,
                key=lambda order: adjacency[
                    np.ix_(order[:split_at], order[split_at:])
                ].sum(),
            )
            bisect(best[:split_at], first_region, count // 2)
            bisect(best[split_at:], first_region + count // 2, count - count // 2)

    bisect(np.arange(len(size)), 0, region_count)

    # Use half of the slack here and reserve the rest for fragment reassignment.
    mean_load = size.sum() / region_count
    loads = np.bincount(region, size, region_count)
    slack = (capacity - mean_load) / 2
    connectivity = adjacency @ np.eye(region_count)[region]
    while len(size):
        allowed = (loads + size[:, None] <= mean_load + slack) & (
            loads[region] - size >= mean_load - slack
        )[:, None]
        gains = (
            connectivity - connectivity[np.arange(len(size)), region][:, None]
        ) * allowed
        cell, target = np.unravel_index(gains.argmax(), gains.shape)
        if gains[cell, target] <= 0:
            break
        for region_id, sign in ((region[cell], -1), (target, 1)):
            loads[region_id] += sign * size[cell]
            connectivity[:, region_id] += sign * adjacency[cell]
        region[cell] = target
    return pa.table(
        {
            "cell": cells["cell"],
            "region": region,
            "room": (capacity - loads[region]).astype(np.int64),
        }
    )
