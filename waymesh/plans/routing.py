"""Jobs that prepare the stored topology for routing and compute route-based metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from waymesh.operators import reach, routing
from waymesh.operators.network import Network, join_with_commas, collect_ordered_refs
from waymesh.sources import schemas
from waymesh.sources.dataset import output_store, stored_topology
from waymesh.sources.scratch import releasing_scratch, stage
from waymesh.sources.topology_tables import Topology, write_topology

TWO_METRES_OF_LATITUDE = 0.00001799


@releasing_scratch()
def routing_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split ways at junctions and write the edges, with lengths and directions, to `routing_edges`."""
    edges = routing.pieces(Network(stored_topology(spark, data_dir))).drop("locality")
    return output_store(spark, output_dir).replace("routing_edges", edges)


def junction_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the permitted turns at each junction, with their angles."""
    return routing.turns(Network(stored_topology(spark, data_dir)))


def simplify_ways(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance_degrees: float = TWO_METRES_OF_LATITUDE,
) -> DataFrame:
    """Write a topology with fewer shape nodes and the same connectivity. Return each way's remaining nodes."""
    network = Network(stored_topology(spark, data_dir))
    links = stage(routing.simplify(network, tolerance_degrees))
    simplified = Topology(
        network.ways.join(links.where("position = 1"), "way_id", "left_semi"),
        network.nodes.join(links.select("node_id").distinct(), "node_id", "left_semi"),
        network.join_by_way(links, network.ways.select("way_id", "arc_uuid")).select(
            *schemas.TOPOLOGY_LINKS
        ),
    )
    write_topology(output_store(spark, output_dir), simplified)
    ways = links.groupBy("way_id", "size_before").agg(
        expr("int(count(*)) AS size_after"), collect_ordered_refs()
    )
    return ways.withColumn("refs", join_with_commas("refs"))


def nearest_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the depot with the shortest route to each node."""
    return reach.nearest_depots(Network(stored_topology(spark, data_dir)))


def depot_distance_matrix(
    spark: SparkSession, data_dir: str, max_distance_m: float = 3000.0
) -> DataFrame:
    """Compute route distances between neighbouring depots. A large detour suggests a missing connection."""
    return reach.depot_distances(
        Network(stored_topology(spark, data_dir)), max_distance_m
    )


def hops_from_main_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each way to the nearest main road."""
    return reach.hops_to_main_roads(Network(stored_topology(spark, data_dir)))


def approx_edge_betweenness(
    spark: SparkSession,
    data_dir: str,
    sources: int | None = None,
    seed: int = 1,
    error: float = 0.1,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the betweenness centrality of routing edges, to show where a data error would have the most impact.

    `sources` is the number of source nodes to sample. By default, enough are sampled to estimate an edge's share of
    all shortest paths to within `error` at the given `confidence`.
    """
    sources = sources or reach.required_sample_size(error, confidence)
    return reach.estimate_betweenness(
        Network(stored_topology(spark, data_dir)), sources, seed, confidence
    )
