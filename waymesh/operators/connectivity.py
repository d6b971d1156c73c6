"""Connectivity analysis of the stored network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    countDistinct,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from waymesh.functions.frames import union_all
from waymesh.graph.blocks import Graph, to_bidirectional_arcs, get_distinct_nodes
from waymesh.graph.components import component_labels, with_component_stats
from waymesh.graph.cuts import bridges, dead_end_edges
from waymesh.graph.paths import shortest_routes
from waymesh.graph.strong import (
    compute_bidirectional_reachability,
    label_strong_components,
)
from waymesh.operators.network import Network, with_locality
from waymesh.operators.skew import salted_join
from waymesh.session import run_concurrently
from waymesh.sources.scratch import stage, stage_with_count

_COMPONENT_COLUMNS = [
    "node_id",
    "group_id AS component_id",
    "group_size AS component_size",
]


def _with_node_id(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("node_id", col("node"))


def find_connected_components(network: Network) -> DataFrame:
    """Return each located node with its component's id (the minimum node id), size, and whether it is the largest."""
    nodes = network.places().selectExpr("node_id", "node_id AS node")
    members, main_component_id = with_component_stats(
        nodes, component_labels(Graph.of(network.edges(), ids_follow_place=True))
    )
    return members.selectExpr(*_COMPONENT_COLUMNS).withColumn(
        "is_main", col("component_id") == main_component_id
    )


def classify_strong_components(network: Network) -> DataFrame:
    """Return each network node with its strongly connected component and its reachability to or from the largest."""
    graph = Graph.of(network.arcs().drop("weight"), ids_follow_place=True)
    members, main_component_id = with_component_stats(
        _with_node_id(get_distinct_nodes(graph.edges)), label_strong_components(graph)
    )
    members = stage(members.selectExpr(*_COMPONENT_COLUMNS))

    arcs = network.with_ends(graph.edges, members, "component_id")
    cross_component_arcs = arcs.selectExpr(
        "src_component_id AS src", "dst_component_id AS dst", "locality"
    ).where("src != dst")
    seed = members.where(col("node_id") == main_component_id).selectExpr(
        "node_id AS node", "0 AS source"
    )
    condensed = Graph.contracted(*stage_with_count(cross_component_arcs))
    reachability = compute_bidirectional_reachability(
        condensed, seed
    ).withColumnRenamed("node", "component_id")
    status = (
        when(col("component_id") == main_component_id, "main")
        .when(expr("upstream IS NOT NULL"), "no_exit")
        .when(expr("downstream IS NOT NULL"), "no_entry")
        .otherwise("apart")
    )
    return salted_join(members, reachability, "component_id", how="left").select(
        *members.columns, status.alias("status")
    )


def find_bridges(network: Network) -> DataFrame:
    """Return the bridges (edges on no cycle) with the number of nodes on the smaller side of each."""
    graph = Graph.of(network.edges(), ids_follow_place=True)
    bridge_edges, (members, _) = run_concurrently(
        graph.edges.sparkSession,
        lambda: bridges(graph),
        lambda: with_component_stats(
            _with_node_id(get_distinct_nodes(graph.edges)), component_labels(graph)
        ),
    )
    bridges_with_size = network.join_by_node(bridge_edges, members, "node_a")
    return bridges_with_size.selectExpr(
        "node_a", "node_b", "least(side, group_size - side) AS cut_off_nodes"
    )


def find_core_and_branches(network: Network) -> DataFrame:
    """Return whether each network node is in the 2-core and, for branch nodes, their core anchor and depth."""
    graph = Graph.of(network.edges(), ids_follow_place=True)
    pruned_edges = dead_end_edges(graph)
    degree_deltas = union_all(
        graph.edges.selectExpr("explode(array(src, dst)) AS node", "1 AS edges"),
        pruned_edges.selectExpr("explode(array(src, dst)) AS node", "-1 AS edges"),
    )
    nodes = degree_deltas.groupBy("node").agg(
        expr("sum(edges) > 0 AS in_core"), expr("min(edges) < 0 AS on_branch")
    )
    nodes, branches = run_concurrently(
        pruned_edges.sparkSession,
        lambda: stage(nodes),
        lambda: Graph.of(
            to_bidirectional_arcs(pruned_edges.withColumn("weight", lit(1.0)))
        ),
    )
    anchors = nodes.where("in_core AND on_branch").selectExpr(
        "0 AS search", "node", "node AS source"
    )
    return nodes.join(shortest_routes(branches, anchors), "node", "left").selectExpr(
        "node AS node_id",
        "in_core",
        "if(in_core, node, source) AS anchor_id",
        "if(in_core, 0, int(distance)) AS depth",
    )


def find_chains(network: Network) -> DataFrame:
    """Return one row per chain of edges through degree-2 nodes, identified by its smallest edge.

    Chains are the connected components of a line graph: each edge becomes a vertex, and two are adjacent
    wherever exactly those two edges meet.
    """
    way_edges = with_locality(network.segments()).groupBy(
        least("from_node", "to_node").alias("node_a"),
        greatest("from_node", "to_node").alias("node_b"),
        "way_id",
    )
    way_edges = stage(
        way_edges.agg(
            F.min("length_m").alias("length_m"), F.min("locality").alias("locality")
        )
    )
    edges = way_edges.groupBy("node_a", "node_b").agg(
        F.min("length_m").alias("length_m"), F.min("locality").alias("locality")
    )
    edges = stage(edges.withColumn("edge", monotonically_increasing_id()))

    incident_edges = edges.selectExpr(
        "explode(array(node_a, node_b)) AS joint", "edge", "locality"
    ).groupBy("joint")
    incident_edges = incident_edges.agg(
        count("*").alias("degree"),
        F.min("edge").alias("src"),
        F.max("edge").alias("dst"),
        F.min("locality").alias("locality"),
    )
    line_graph = Graph.of(incident_edges.where("degree = 2").drop("degree"))
    interior_nodes = (
        line_graph.edges.selectExpr("explode(array(src, dst)) AS edge", "joint")
        .groupBy("edge")
        .agg(collect_list("joint").alias("joints"))
    )
    labelled_edges = (
        edges.join(
            component_labels(line_graph).withColumnRenamed("node", "edge"),
            "edge",
            "left",
        )
        .join(interior_nodes, "edge", "left")
        .selectExpr(
            "node_a",
            "node_b",
            "length_m",
            "coalesce(label, edge) AS chain",
            "array_except(array(node_a, node_b), coalesce(joints, array())) AS ends",
        )
    )
    labelled_edges = stage(labelled_edges)

    chain_ways = salted_join(
        way_edges.select("node_a", "node_b", "way_id"),
        labelled_edges,
        ["node_a", "node_b"],
    )
    chains = labelled_edges.groupBy("chain").agg(
        expr("min(struct(node_a, node_b)) AS smallest"),
        count("*").alias("edge_count"),
        F.sum("length_m").alias("length_m"),
        F.min(array_min("ends")).alias("end_low"),
        F.max(array_max("ends")).alias("end_high"),
    )
    chains_with_way_count = chains.join(
        chain_ways.groupBy("chain").agg(countDistinct("way_id").alias("way_count")),
        "chain",
    )
    return chains_with_way_count.select(
        "smallest.*", "edge_count", "length_m", "way_count", "end_low", "end_high"
    )
