"""Data quality jobs that check a stored topology."""

from pyspark.sql import DataFrame, SparkSession

from waymesh.operators import shapes
from waymesh.operators.near_misses import find_near_misses
from waymesh.operators.network import Network
from waymesh.operators.validation import audit
from waymesh.operators.zones import length_by_zone_and_class
from waymesh.sources.dataset import STORED_NAMES, read_table, stored_topology


def stored_topology_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all inconsistencies between the way, node and link tables."""
    return audit(stored_topology(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each node that has coordinates as a junction, through node, dead end or isolated node."""
    return shapes.degrees(Network(stored_topology(spark, data_dir)))


def way_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each way's size and length, and whether it is degenerate, closed or self-touching."""
    return shapes.way_shapes(Network(stored_topology(spark, data_dir)))


def duplicate_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ways with the same node sequence in either direction, and select one to keep per group."""
    return shapes.duplicates(Network(stored_topology(spark, data_dir)))


def overlapping_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments shared by multiple ways, and flag conflicts between those ways."""
    return shapes.overlaps(Network(stored_topology(spark, data_dir)))


def near_miss_dead_ends(
    spark: SparkSession, data_dir: str, radius_m: float = 1.0
) -> DataFrame:
    """Find dead ends within `radius_m` of another way's node."""
    return find_near_misses(Network(stored_topology(spark, data_dir)), radius_m)


def geometry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each way's nodes have moved from the source geometry."""
    return shapes.drift(Network(stored_topology(spark, data_dir)))


def approx_segment_length_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: tuple[int, ...] = (1, 10, 50, 90, 99),
) -> DataFrame:
    """Estimate segment length percentiles per road class, to help choose a safe grid resolution."""
    return shapes.length_quantiles(
        Network(stored_topology(spark, data_dir)), percentiles
    )


def zone_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total network length per zone and road class."""
    return length_by_zone_and_class(
        read_table(spark, data_dir, STORED_NAMES.ways),
        read_table(spark, data_dir, "extract_zones"),
    )
