"""Strongly connected components (SCCs) of a directed graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from waymesh.functions.frames import union_all
from waymesh.graph.blocks import Graph, get_distinct_nodes, reduce_graph
from waymesh.graph.components import component_labels
from waymesh.graph.local import (
    Block,
    build_kernel_rows,
    min_connected_index,
    min_upstream_index,
)
from waymesh.graph.paths import shortest_routes
from waymesh.operators.skew import salted_join
from waymesh.session import run_concurrently
from waymesh.sources.scratch import stage, stage_measured


def label_strong_components(graph: Graph) -> DataFrame:
    """Return each `node` that lies on a cycle, with a `label` identifying its strongly connected component.

    Each step finds pairs of mutually reachable nodes. The SCCs are the connected components of those pairs.
    """
    scc_edges, remaining_graph = [], graph
    while remaining_graph is not None:
        new_edges, remaining_graph = reduce_graph(
            remaining_graph, _contract_block_sccs, "src BIGINT, dst BIGINT"
        )
        scc_edges.append(new_edges)
        if remaining_graph is not None:
            new_edges, remaining_graph = _split_by_pivots(
                remaining_graph, seed=len(scc_edges)
            )
            scc_edges.append(new_edges)
    return component_labels(graph._replace(edges=union_all(*scc_edges)))


def compute_bidirectional_reachability(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Return the minimum `source` among the seeds `upstream` and `downstream` of each `node`, where any exist."""

    def propagate_min_source(output_col: str, src_col: str, dst_col: str) -> DataFrame:
        arcs = graph.edges.selectExpr(
            f"{src_col} AS src", f"{dst_col} AS dst", "0D AS weight", "locality"
        )
        labels = shortest_routes(
            graph._replace(edges=arcs), seeds.withColumn("search", lit(0))
        )
        return labels.selectExpr("node", f"source AS {output_col}")

    labels_by_direction = run_concurrently(
        seeds.sparkSession,
        lambda: propagate_min_source("upstream", "src", "dst"),
        lambda: propagate_min_source("downstream", "dst", "src"),
    )
    return (
        union_all(*labels_by_direction)
        .groupBy("node")
        .agg(
            F.min("upstream").alias("upstream"), F.min("downstream").alias("downstream")
        )
    )


def _split_by_pivots(graph: Graph, seed: int) -> tuple[DataFrame, Graph]:
    """Run one round of forward-backward colouring, returning the edges of resolved SCCs and the remaining graph.

    Each node is coloured with the minimum random id upstream and downstream of it. All nodes in an SCC share a colour
    pair, so arcs between different pairs are dropped. Where both colours are the same pivot, that pivot's SCC is
    fully resolved.
    """
    colours = stage(
        compute_bidirectional_reachability(
            graph,
            get_distinct_nodes(graph.edges).withColumn(
                "source", xxhash64(lit(seed), "node")
            ),
        )
    )
    arcs = graph.edges
    for endpoint in ("src", "dst"):
        arcs = salted_join(
            arcs,
            colours.selectExpr(
                f"node AS {endpoint}",
                f"array(upstream, downstream) AS {endpoint}_colours",
            ),
            endpoint,
        )
    same_colour_arcs = arcs.where("src_colours = dst_colours").selectExpr(
        *graph.edges.columns, "src_colours[0] = src_colours[1] AS is_tie"
    )
    same_colour_arcs, metrics = stage_measured(
        same_colour_arcs, left=expr("count_if(NOT is_tie)")
    )
    return same_colour_arcs.where("is_tie").drop("is_tie"), Graph.contracted(
        same_colour_arcs.where("NOT is_tie").drop("is_tie"), metrics["left"]
    )


def _find_scc_representatives(
    num_nodes: int, tails: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Return a representative of each node's SCC. This is the single-block counterpart of `_split_by_pivots`."""
    is_bidirectional = np.isin(tails * num_nodes + heads, heads * num_nodes + tails)
    representative = min_connected_index(
        num_nodes, tails[is_bidirectional], heads[is_bidirectional]
    )
    rng = np.random.default_rng(0)
    while (crosses_components := representative[tails] != representative[heads]).any():
        tails = representative[tails[crosses_components]]
        heads = representative[heads[crosses_components]]
        order = rng.permutation(np.unique(np.r_[tails, heads]))
        rank = np.zeros(num_nodes, np.int64)
        pivot = np.arange(num_nodes)
        rank[order] = np.arange(len(order))
        tail_ranks, head_ranks = rank[tails], rank[heads]
        upstream = min_upstream_index(len(order), tail_ranks, head_ranks)
        downstream = min_upstream_index(len(order), head_ranks, tail_ranks)
        pivot[order] = np.where(upstream == downstream, order[upstream], order)
        is_same_colour = (upstream[tail_ranks] == upstream[head_ranks]) & (
            downstream[tail_ranks] == downstream[head_ranks]
        )
        representative = pivot[representative]
        tails = tails[is_same_colour]
        heads = heads[is_same_colour]
    return representative


def _contract_block_sccs(edges: pa.Table, ports: pa.Table) -> pa.Table:
    """Contract a block's local SCCs, keeping only the arcs on port-to-port paths for the next level."""
    block = Block.of(edges)
    num_nodes = len(block.nodes)
    is_port = block.marked(ports)
    representative = _find_scc_representatives(num_nodes, block.src, block.dst)
    has_port = np.zeros(num_nodes, bool)
    has_port[representative[is_port]] = True
    rank = np.argsort(
        np.lexsort([np.random.default_rng(0).random(num_nodes), ~has_port])
    )[representative]
    reachable_from_port, reaches_port = (
        min_upstream_index(num_nodes, rank[tails], rank[heads])[rank] < has_port.sum()
        for tails, heads in ((block.src, block.dst), (block.dst, block.src))
    )

    representative_ids = block.nodes[representative]
    is_merged = representative != np.arange(num_nodes)
    connects_ports = (
        (representative[block.src] != representative[block.dst])
        & reachable_from_port[block.src]
        & reaches_port[block.dst]
    )
    arcs = np.unique(
        np.column_stack(
            [
                representative_ids[block.src[connects_ports]],
                representative_ids[block.dst[connects_ports]],
            ]
        ),
        axis=0,
    )
    port_ids = block.nodes[is_merged & is_port]
    port_representatives = representative_ids[is_merged & is_port]
    remaining_rows = build_kernel_rows(
        edges,
        False,
        src=np.r_[arcs[:, 0], port_ids, port_representatives],
        dst=np.r_[arcs[:, 1], port_representatives, port_ids],
    )
    return pa.concat_tables(
        [
            build_kernel_rows(
                edges,
                True,
                src=block.nodes[is_merged],
                dst=representative_ids[is_merged],
            ),
            remaining_rows,
        ]
    )
