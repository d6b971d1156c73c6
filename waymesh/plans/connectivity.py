"""Jobs that analyse the connectivity of the stored topology."""

from pyspark.sql import DataFrame, SparkSession

from waymesh.functions.geodesy import has_valid_coordinates
from waymesh.operators import connectivity
from waymesh.operators.clustering import cluster_nearby_nodes
from waymesh.operators.neighbours import count_neighbours
from waymesh.operators.network import Network
from waymesh.operators.partitioning import balanced_regions
from waymesh.sources.dataset import STORED_NAMES, read_table, stored_topology


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each node that has valid coordinates with its connected component."""
    return connectivity.find_connected_components(
        Network(stored_topology(spark, data_dir))
    )


def oneway_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify strongly connected components to find those a route can enter but not leave, or vice versa."""
    return connectivity.classify_strong_components(
        Network(stored_topology(spark, data_dir))
    )


def critical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bridges (edges whose removal disconnects the network) and the size of the part each disconnects."""
    return connectivity.find_bridges(Network(stored_topology(spark, data_dir)))


def prune_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the network's 2-core and the dead-end branches attached to it."""
    return connectivity.find_core_and_branches(
        Network(stored_topology(spark, data_dir))
    )


def merge_way_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the network into chains of edges between junctions and dead ends, across way boundaries."""
    return connectivity.find_chains(Network(stored_topology(spark, data_dir)))


def way_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each way's adjacent ways, which helps detect ways connected by an incorrectly merged node."""
    return count_neighbours(read_table(spark, data_dir, STORED_NAMES.links))


def cluster_close_nodes(
    spark: SparkSession, data_dir: str, tolerance_m: float = 0.5
) -> DataFrame:
    """Cluster nodes by distance to detect nearby nodes that were rounded into different grid cells."""
    return cluster_nearby_nodes(
        read_table(spark, data_dir, STORED_NAMES.nodes).where(has_valid_coordinates()),
        tolerance_m,
    )


def partition_network(
    spark: SparkSession, data_dir: str, regions: int = 16, slack: float = 0.05
) -> DataFrame:
    """Partition the network into regions of nearly equal size with few cut edges."""
    return balanced_regions(Network(stored_topology(spark, data_dir)), regions, slack)
