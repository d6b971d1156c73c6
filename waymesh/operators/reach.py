"""Shortest-path distances, hop counts and betweenness on the network."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, try_divide, xxhash64

from waymesh.functions.geodesy import FROM, TIE_TOLERANCE_M, TO, distance_m, z_order
from waymesh.graph.blocks import Graph, get_distinct_nodes
from waymesh.graph.loads import compute_route_loads
from waymesh.graph.paths import shortest_routes
from waymesh.operators.network import Network
from waymesh.operators.routing import pieces
from waymesh.session import run_concurrently
from waymesh.sources.scratch import stage, stage_with_count, stage_concurrently

MAIN_CLASSES = ("motorway", "trunk", "primary")


def _arcs_and_depots(network: Network) -> tuple[Graph, DataFrame]:
    return run_concurrently(
        network.nodes.sparkSession,
        lambda: Graph.of(network.arcs(), ids_follow_place=True),
        lambda: stage(network.depots()),
    )


def nearest_depots(network: Network) -> DataFrame:
    """Return each network node with the depot that has the shortest route to it, breaking ties by lowest id."""
    graph, depots = _arcs_and_depots(network)
    labels = shortest_routes(
        graph,
        depots.selectExpr("0 AS search", "node_id AS node", "node_id AS source"),
        tolerance=TIE_TOLERANCE_M,
    )
    nearest = labels.groupBy("node").agg(
        F.min("source").alias("depot_id"), F.min("distance").alias("distance_m")
    )
    return (
        get_distinct_nodes(graph.edges)
        .join(nearest, "node", "left")
        .withColumnRenamed("node", "node_id")
    )


def depot_distances(network: Network, limit_m: float) -> DataFrame:
    """Return the route and direct distances for each ordered pair of depots whose route is within `limit_m`."""
    graph, depots = _arcs_and_depots(network)
    seeds = depots.selectExpr(
        "node_id AS search", "node_id AS node", "node_id AS source"
    )
    routes = shortest_routes(graph, seeds, limit=limit_m, targets=seeds).where(
        "node != source"
    )
    routes = routes.selectExpr(
        "source AS from_depot", "node AS to_depot", "distance AS route_m"
    )
    for endpoint in ("from", "to"):
        routes = routes.join(
            depots.toDF(f"{endpoint}_depot", f"{endpoint}_lon", f"{endpoint}_lat"),
            f"{endpoint}_depot",
        )
    distances = routes.select(
        "from_depot", "to_depot", "route_m", distance_m(FROM, TO).alias("direct_m")
    )
    return distances.withColumn("detour", try_divide("route_m", "direct_m"))


def hops_to_main_roads(network: Network) -> DataFrame:
    """Return each stored way's minimum hop count to a main road and that road's id, breaking ties by lowest id.

    To avoid a self-join on ways, ways and shared nodes form a bipartite graph in which leaving a way costs one hop.
    """
    way_nodes = stage(
        network.entries()
        .groupBy("way_id", "node_id")
        .agg(F.min(z_order()).alias("locality"))
    )
    localities = way_nodes.groupBy("way_id").agg(
        expr("min_by(locality, struct(node_id = 0, node_id)) AS locality")
    )
    ways = localities.join(network.roads(), "way_id").selectExpr(
        "way_id",
        "locality",
        f"highway IN {MAIN_CLASSES} AS is_main",
        "2 * monotonically_increasing_id() AS way",
    )
    shared_nodes = (
        way_nodes.groupBy("node_id")
        .count()
        .where("count > 1")
        .selectExpr("node_id", "2 * monotonically_increasing_id() + 1 AS joint")
    )
    ways, shared_nodes = stage_concurrently(ways, shared_nodes)

    edges = network.join_by_way(
        network.join_by_node(way_nodes.drop("locality"), shared_nodes), ways
    )
    graph = Graph.of(
        edges.selectExpr(
            "stack(2, way, joint, 1D, joint, way, 0D) AS (src, dst, weight)", "locality"
        )
    )
    labels = shortest_routes(
        graph,
        ways.where("is_main").selectExpr(
            "0 AS search", "way AS node", "way_id AS source"
        ),
    )
    hop_counts = ways.join(
        labels.withColumnRenamed("node", "way"), "way", "left"
    ).selectExpr(
        "way_id",
        "if(is_main, 0, int(distance)) AS hops",
        "if(is_main, way_id, source) AS main_way_id",
    )
    return network.ways.select("way_id").join(hop_counts, "way_id", "left")


def required_sample_size(error: float, confidence: float) -> int:
    """Return the sample size to estimate an edge's share of all routes within `error`, by Hoeffding's inequality."""
    return math.ceil(math.log(2 / (1 - confidence)) / (2 * error**2))


def estimate_betweenness(
    network: Network, sample_size: int, seed: int, confidence: float
) -> DataFrame:
    """Return an unbiased estimate of edge betweenness for each way piece between junctions.

    Shortest routes from a uniform sample of junctions to all others are counted and scaled up (Brandes and Pich,
    2007); the count is exact if every junction is sampled. Only one of several equally short routes is counted.

    On any network, each estimate is within `error_bound` of the true value with the given `confidence`. Its
    `standard_error`, computed from the variance across sampled sources, is usually much smaller.
    """
    spark = network.ways.sparkSession
    edges = stage(pieces(network))
    arcs = edges.selectExpr(
        "stack(2, from_node, to_node, forward, to_node, from_node, backward) AS (src, dst, permitted)",
        "struct(greatest(length_m, 0.001D) AS weight, way_id, piece_no, locality) AS piece",
    )
    shortest_arcs = (
        arcs.where("permitted AND src != dst")
        .groupBy("src", "dst")
        .agg(F.min("piece").alias("piece"))
    )
    graph, (junctions, junction_count) = run_concurrently(
        spark,
        lambda: Graph.of(
            shortest_arcs.select("src", "dst", "piece.*"), ids_follow_place=True
        ),
        lambda: stage_with_count(
            get_distinct_nodes(edges.selectExpr("from_node AS src", "to_node AS dst"))
        ),
    )
    sampled_sources = junctions.orderBy(xxhash64(lit(seed), "node")).limit(sample_size)
    per_arc = compute_route_loads(graph, stage(sampled_sources))
    per_piece = (
        per_arc.join(graph.edges, ["src", "dst"])
        .groupBy("way_id", "piece_no")
        .agg(F.sum("routes").alias("routes"), F.sum("squares").alias("squares"))
    )
    scale = max(junction_count / sample_size, 1.0)
    share_error = (
        math.sqrt(math.log(2 / (1 - confidence)) / (2 * sample_size))
        if scale > 1
        else 0.0
    )
    variance = f"greatest(squares - pow(routes, 2) / {sample_size}, 0) / {max(sample_size - 1, 1)}"
    return edges.join(per_piece, ["way_id", "piece_no"], "left").selectExpr(
        "way_id",
        "piece_no",
        "from_node",
        "to_node",
        "length_m",
        "coalesce(routes, 0) AS sampled_routes",
        f"sqrt({variance} * {junction_count * (scale - 1)}D) AS standard_error",
        f"{share_error * junction_count * (junction_count - 1)}D AS error_bound",
        f"coalesce(routes, 0) * {scale}D AS betweenness",
    )
