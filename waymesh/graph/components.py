"""Compute connected components by iterative block contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from waymesh.graph.blocks import Graph, to_bidirectional_arcs
from waymesh.graph.local import Block, min_connected_index
from waymesh.operators.skew import salted_join
from waymesh.sources.scratch import stage, stage_measured

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def component_labels(graph: Graph, level: int = 0) -> DataFrame:
    """Return each `node` with a `label`, the id of its connected component's representative node.

    Each block contracts its local components to their roots. Roots that share a port are connected by an edge
    in the next, much smaller graph. Roots are chosen in a new pseudo-random order at each level and their edges
    are colocated, so even a graph with poor locality loses a constant fraction of its nodes per level
    (Lacki, Mirrokni and Wlodarczyk, 2018).
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            yield _find_local_roots(
                Block.of(pa.Table.from_batches(edge_batches)), level
            )

    local_roots = (
        graph.in_blocks()
        .select("src", "dst")
        .mapInArrow(find_roots, "node BIGINT, root BIGINT")
    )
    if graph.blocks == 1:
        return stage(local_roots.withColumnRenamed("root", "label"))
    window = "OVER (PARTITION BY node ORDER BY root ROWS UNBOUNDED PRECEDING)"
    node_roots = local_roots.selectExpr(
        "*", f"first(root) {window} AS owner", f"row_number() {window} = 1 AS is_first"
    )
    node_roots, metrics = stage_measured(
        node_roots, shared=expr("count_if(root != owner)")
    )
    members = node_roots.where("is_first").select("node", "root")
    if not metrics["shared"]:
        return members.withColumnRenamed("root", "label")
    root_edges = to_bidirectional_arcs(
        node_roots.where("root != owner").selectExpr("root AS src", "owner AS dst")
    ).distinct()
    root_labels = component_labels(
        Graph.contracted(
            root_edges.withColumn("locality", col("src")), 2 * metrics["shared"]
        ),
        level + 1,
    )
    labelled = salted_join(
        members, root_labels.withColumnRenamed("node", "root"), "root", how="left"
    )
    return labelled.selectExpr("node", "coalesce(label, root) AS label")


def _find_local_roots(block: Block, level: int) -> pa.RecordBatch:
    """Map each node to the first node of its component in a pseudo-random order seeded by `level`."""
    hashes = (block.nodes.view(np.uint64) + np.uint64(level)) * _HASH_MULTIPLIER
    order = np.argsort((hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER)
    rank = np.argsort(order)
    root = min_connected_index(len(order), rank[block.src], rank[block.dst])
    return pa.record_batch(
        {"node": block.nodes[order], "root": block.nodes[order][root]}
    )


def with_component_stats(
    nodes: DataFrame, labels: DataFrame, **aggregations: Column
) -> tuple[DataFrame, int | None]:
    """Add each component's lowest `node_id` as `group_id`, its `group_size` and any `aggregations` to `nodes`.

    Rows are joined to `labels` on `node`, and unmatched nodes form singleton components. Also returns
    the id of the largest component, breaking ties by lowest id.
    """
    members = stage(
        salted_join(nodes, labels, "node", how="left").withColumn(
            "label", coalesce("label", "node")
        )
    )
    stats = members.groupBy("label").agg(
        F.min("node_id").alias("group_id"),
        count("*").alias("group_size"),
        *(aggregation.alias(name) for name, aggregation in aggregations.items()),
    )
    stats, metrics = stage_measured(
        stats, largest=expr("min_by(group_id, struct(-group_size, group_id))")
    )
    return (
        salted_join(members, stats, "label").drop("label", "node"),
        metrics["largest"],
    )
