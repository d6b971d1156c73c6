"""Subtree aggregations and cut statistics derived from a spanning forest."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from waymesh.functions.frames import union_all
from waymesh.graph.blocks import Graph, to_bidirectional_arcs
from waymesh.graph.components import component_labels
from waymesh.graph.paths import shortest_routes
from waymesh.operators.skew import salted_join
from waymesh.sources.scratch import RollingStage, stage

_COMBINERS = {"sum": np.add, "bit_xor": np.bitwise_xor}


def subtree_totals(forest: DataFrame, **aggregates: str) -> DataFrame:
    """For each `search` and `node`, return its `parent` and each named column aggregated over the node's subtree.

    `forest` holds route labels, and each aggregate is `sum` or `bit_xor`. Each block first aggregates locally.
    Its totals propagate to a *gate*, an ancestor node in another block. The much smaller tree of gates is
    aggregated across blocks, and each block then adds the incoming totals.
    """
    agg_exprs = [
        expr(f"{function}({name}) AS {name}") for name, function in aggregates.items()
    ]
    forest = forest.select("search", "node", "parent", "found_in", *aggregates)

    def aggregate_block(block: pa.Table) -> pa.Table:
        return _aggregate_block_subtrees(block, aggregates)

    def aggregate_within_blocks(df: DataFrame) -> DataFrame:
        schema = ", ".join(
            f"{name} BIGINT"
            for name in ("search", "node", "parent", "gate", *aggregates)
        )
        return df.groupBy("search", "found_in").applyInArrow(aggregate_block, schema)

    local_totals = stage(aggregate_within_blocks(forest))
    gate_totals = (
        local_totals.where("parent = gate")
        .groupBy("search", col("gate").alias("node"))
        .agg(*agg_exprs)
    )
    inflow = _aggregate_by_pointer_doubling(
        gate_totals.join(
            local_totals.selectExpr("search", "node", "gate AS parent"),
            ["search", "node"],
        ),
        aggregates,
    )
    inflow = inflow.withColumnsRenamed({name: f"{name}_inflow" for name in aggregates})
    return aggregate_within_blocks(
        forest.join(inflow, ["search", "node"], "left")
    ).drop("gate")


def _aggregate_block_subtrees(block: pa.Table, aggregates: dict[str, str]) -> pa.Table:
    """Compute subtree totals within one block of one search, and each node's nearest ancestor outside the block."""
    totals = {name: block[name].to_numpy().copy() for name in aggregates}
    for name, function in aggregates.items():
        if f"{name}_inflow" in block.column_names:
            totals[name] = _COMBINERS[function](
                totals[name], block[f"{name}_inflow"].fill_null(0).to_numpy()
            )
    ancestor = pc.index_in(block["parent"], block["node"]).fill_null(-1).to_numpy()
    root = np.where(ancestor < 0, np.arange(len(block)), ancestor)
    while (has_ancestor := ancestor >= 0).any():
        for name, function in aggregates.items():
            _COMBINERS[function].at(
                totals[name], ancestor[has_ancestor], totals[name][has_ancestor]
            )
        ancestor = np.where(has_ancestor, ancestor[ancestor], -1)
        root = root[root]
    return pa.table(
        {
            **{name: block[name] for name in ("search", "node", "parent")},
            "gate": block["parent"].take(root),
            **totals,
        }
    )


def _aggregate_by_pointer_doubling(
    forest: DataFrame, aggregates: dict[str, str]
) -> DataFrame:
    """Compute subtree totals with joins. Each iteration propagates them twice as far up the tree as the last."""
    agg_exprs = [
        expr(f"{function}({name}) AS {name}") for name, function in aggregates.items()
    ]
    totals = forest.selectExpr("search", "node", "parent AS ancestor", *aggregates)
    state = RollingStage()
    while True:
        totals, metrics = state.advance(totals, climbing=count("ancestor"))
        if not metrics["climbing"]:
            return totals.drop("ancestor")
        active = totals.where("ancestor IS NOT NULL")
        next_ancestors = active.selectExpr(
            "search", "node AS ancestor", "ancestor AS higher"
        )
        jumps = salted_join(
            active.select("search", "node", "ancestor"),
            next_ancestors,
            ["search", "ancestor"],
        )
        totals = (
            union_all(
                totals.drop("ancestor"),
                active.selectExpr("search", "ancestor AS node", *aggregates),
                jumps.drop("ancestor"),
            )
            .groupBy("search", "node")
            .agg(F.max("higher").alias("ancestor"), *agg_exprs)
        )


def spanning_cuts(graph: Graph) -> DataFrame:
    """For each edge (`low`, `high`) of a spanning forest, return statistics for the subtree below it.

    - `side`: the subtree size, where each node counts as 1 plus the `weight` of its self-loops;
    - `loose_ends`: the number of non-tree edge endpoints in the subtree, out of `all_loose_ends` in the component;
    - `isolated`: whether no non-tree edge crosses the cut. Each such edge has a 128-bit hash, which cancels
      under XOR when both endpoints are in the subtree (Pritchard and Thurimella, 2011).

    Parallel edges count as one. Unlike `reduce_graph`, this works on any graph.
    """
    roots = (
        component_labels(graph)
        .where("node = label")
        .selectExpr("0 AS search", "node", "node AS source")
    )
    arcs = to_bidirectional_arcs(
        graph.edges.selectExpr("src", "dst", "locality", "1D AS weight")
    )
    forest = stage(shortest_routes(Graph.contracted(arcs, 2 * graph.size), roots))
    tree_edges = forest.where("parent IS NOT NULL").selectExpr(
        "node", "source", "least(node, parent) AS low", "greatest(node, parent) AS high"
    )

    pairs = graph.edges.groupBy(
        least("src", "dst").alias("low"), greatest("src", "dst").alias("high")
    )
    non_tree_edges = pairs.agg(F.sum("weight").alias("weight")).join(
        tree_edges, ["low", "high"], "left_anti"
    )
    hashes = "xxhash64(1, low, high) AS hash_1", "xxhash64(2, low, high) AS hash_2"
    aggregates = {
        "side": "sum",
        "loose_ends": "sum",
        "hash_1": "bit_xor",
        "hash_2": "bit_xor",
    }
    node_values = union_all(
        forest.selectExpr(
            "node",
            "parent",
            "found_in",
            "1L AS side",
            "0L AS loose_ends",
            "0L AS hash_1",
            "0L AS hash_2",
        ),
        non_tree_edges.selectExpr(
            "stack(2, low, weight, high, 0L) AS (node, side)",
            "1L AS loose_ends",
            *hashes,
        ),
    )
    node_values = node_values.groupBy(expr("0L AS search"), "node").agg(
        F.max("parent").alias("parent"),
        F.max("found_in").alias("found_in"),
        *(
            expr(f"{function}({name}) AS {name}")
            for name, function in aggregates.items()
        ),
    )
    totals = stage(subtree_totals(stage(node_values), **aggregates))
    components = totals.where("parent IS NULL").selectExpr(
        "node AS source", "loose_ends AS all_loose_ends"
    )
    cuts = salted_join(tree_edges, components, "source").join(totals, "node")
    return cuts.selectExpr(
        "low",
        "high",
        "side",
        "loose_ends",
        "all_loose_ends",
        "hash_1 = 0 AND hash_2 = 0 AS isolated",
    )
