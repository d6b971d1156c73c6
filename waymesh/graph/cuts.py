"""Find bridges (edges on no cycle) and dead ends (edges leading to no cycle) in an undirected graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit

from waymesh.graph.blocks import Graph, reduce_graph
from waymesh.graph.local import Block, Forest, build_kernel_rows
from waymesh.graph.trees import spanning_cuts


def bridges(graph: Graph) -> DataFrame:
    """Return edges (`node_a`, `node_b`) whose removal disconnects their component, with the node count on one `side`.

    During contraction, each edge keeps its original endpoint ids. A synthetic edge has no such ids: it either links
    two nodes that were connected by a cycle, or is a self-loop holding the `weight` of the nodes merged into its node.
    """
    edges = graph.edges.selectExpr(
        "src", "dst", "src AS node_a", "dst AS node_b", "0L AS weight", "locality"
    )
    schema = "src BIGINT, dst BIGINT, node_a BIGINT, node_b BIGINT, weight BIGINT"
    decided, remaining = reduce_graph(
        graph._replace(edges=edges), _find_block_bridges, schema
    )
    bridge_edges = decided.selectExpr("node_a", "node_b", "weight AS side")
    if remaining is None:
        return bridge_edges
    pairs = remaining.edges.groupBy(
        least("src", "dst").alias("low"), greatest("src", "dst").alias("high")
    )
    pair_counts = pairs.agg(
        count("*").alias("edges"),
        F.max("node_a").alias("node_a"),
        F.max("node_b").alias("node_b"),
    )
    cuts = (
        spanning_cuts(remaining)
        .where("isolated")
        .join(pair_counts.where("edges = 1 AND node_a IS NOT NULL"), ["low", "high"])
    )
    return bridge_edges.unionByName(cuts.select(*bridge_edges.columns))


def _find_block_bridges(edges: pa.Table, ports: pa.Table) -> pa.Table:
    """Finalize local bridges whose subtree has no port, defer the other bridges, and contract all remaining edges."""
    block = Block.of(edges)
    node_count = len(block.nodes)
    is_port = block.marked(ports)
    forest = Forest.of(block, is_port)
    parent, parent_edge = forest.parent, forest.edge

    # The edge into a subtree is a bridge if no non-tree edge leaves that subtree.
    non_tree_endpoints = np.stack([block.src, block.dst])[:, ~forest.used]
    bounds = {}
    for reducer in (np.minimum, np.maximum):
        entry_times = forest.enters.copy()
        reducer.at(
            entry_times,
            non_tree_endpoints.ravel(),
            forest.enters[non_tree_endpoints[::-1].ravel()],
        )
        bounds[reducer] = forest.over_subtrees(entry_times, reducer)
    is_isolated = (bounds[np.minimum] >= forest.enters) & (
        bounds[np.maximum] <= forest.leaves
    )
    is_local_bridge = (
        (parent >= 0) & edges["node_a"].is_valid().to_numpy()[parent_edge] & is_isolated
    )
    subtree_has_port = forest.over_subtrees(is_port) > 0
    decided = is_local_bridge & ~subtree_has_port
    undecided = is_local_bridge & subtree_has_port

    # Merge all other nodes into their nearest retained ancestor. Ports remain in the next level, so they
    # pass on their accumulated weight without counting themselves.
    is_merged = ~undecided & (parent >= 0)
    merge_target = np.where(is_merged, parent, np.arange(node_count))
    while (merge_target[merge_target] != merge_target).any():
        merge_target = merge_target[merge_target]
    input_weights, merged_weights = np.zeros((2, node_count), np.int64)
    np.add.at(input_weights, block.src, edges["weight"].to_numpy())
    np.add.at(
        merged_weights,
        merge_target,
        (input_weights + (is_merged & ~is_port)) * is_port[forest.root],
    )

    def build_rows(
        mask: np.ndarray,
        targets: np.ndarray,
        weight: np.ndarray,
        is_original: bool,
        is_decided: bool = False,
    ) -> pa.Table:
        endpoints = {
            name: (
                edges[name].take(parent_edge[mask])
                if is_original
                else pa.nulls(mask.sum(), pa.int64())
            )
            for name in ("node_a", "node_b")
        }
        return build_kernel_rows(
            edges,
            is_decided,
            src=block.nodes[mask],
            dst=block.nodes[targets[mask]],
            **endpoints,
            weight=weight[mask]
        )

    zero_weights = np.zeros(node_count, np.int64)
    return pa.concat_tables(
        [
            build_rows(
                decided,
                parent,
                forest.over_subtrees(input_weights + 1),
                is_original=True,
                is_decided=True,
            ),
            build_rows(undecided, merge_target[parent], zero_weights, is_original=True),
            build_rows(
                is_merged & is_port, merge_target, zero_weights, is_original=False
            ),
            build_rows(
                merged_weights > 0, merge_target, merged_weights, is_original=False
            ),
        ]
    )


def dead_end_edges(graph: Graph) -> DataFrame:
    """Return the edges (`src` < `dst`, with `locality`) removed by repeatedly pruning leaves until none remain."""
    decided, remaining = reduce_graph(
        graph._replace(edges=graph.edges.select("src", "dst", "locality")),
        _find_block_dead_ends,
        "src BIGINT, dst BIGINT",
    )
    if remaining is None:
        return decided
    cuts = spanning_cuts(
        remaining._replace(edges=remaining.edges.withColumn("weight", lit(0)))
    )
    dead_ends = cuts.where("loose_ends IN (0, all_loose_ends)").selectExpr(
        "low AS src", "high AS dst"
    )
    return decided.unionByName(remaining.edges.join(dead_ends, ["src", "dst"]))


def _find_block_dead_ends(edges: pa.Table, ports: pa.Table) -> pa.Table:
    """Finalize the edges that are pruned even with all ports pinned, and defer the undecided ones.

    Edges that survive even with no ports pinned cannot be dead ends, so they are replaced by marker self-loops.
    """
    block = Block.of(edges)
    is_port = block.marked(ports)
    may_remain = _prune_leaves(block, is_port)
    must_remain = _prune_leaves(block, np.zeros_like(is_port))
    undecided = may_remain & ~must_remain

    def get_endpoint_mask(edge_mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                np.r_[block.src[edge_mask], block.dst[edge_mask]],
                minlength=len(block.nodes),
            )
            > 0
        )

    src = block.nodes[block.src]
    dst = block.nodes[block.dst]
    loop_nodes = block.nodes[
        get_endpoint_mask(must_remain) & (is_port | get_endpoint_mask(undecided))
    ]
    dead_ends = build_kernel_rows(
        edges, True, src=src[~may_remain], dst=dst[~may_remain]
    )
    return pa.concat_tables(
        [
            dead_ends,
            build_kernel_rows(
                edges,
                False,
                src=np.r_[src[undecided], loop_nodes],
                dst=np.r_[dst[undecided], loop_nodes],
            ),
        ]
    )


def _prune_leaves(block: Block, is_pinned: np.ndarray) -> np.ndarray:
    """Return a mask of the edges that remain after repeatedly pruning all unpinned leaves.

    Edges outside the spanning forest close a cycle, so they always remain. A tree edge remains if there is
    a non-tree edge or a pinned node on each side of it.
    """
    forest = Forest.of(block, is_pinned)
    is_anchor = is_pinned.copy()
    keep_mask = ~forest.used
    is_anchor[block.src[keep_mask]] = is_anchor[block.dst[keep_mask]] = True
    anchor_counts = forest.over_subtrees(is_anchor)
    has_parent = forest.parent >= 0
    keep_mask[forest.edge[has_parent]] = (
        (anchor_counts > 0) & (anchor_counts < anchor_counts[forest.root])
    )[has_parent]
    return keep_mask
