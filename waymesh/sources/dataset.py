"""Access to the folder of Parquet tables read by the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from waymesh.sources import schemas
from waymesh.sources.scratch import output_folder
from waymesh.sources.stores import FolderStore
from waymesh.sources.topology_tables import Topology, TopologyNames, read_topology

TABLES = {
    "input_ways": schemas.WAYS,
    "input_points": schemas.POINTS,
    "binary_ways": schemas.WAYS,
    "arc_vertices": schemas.ARC_VERTICES,
    "way_edits": schemas.WAY_EDITS,
    "stored_ways": schemas.TOPOLOGY_WAYS,
    "stored_nodes": schemas.TOPOLOGY_NODES,
    "stored_links": schemas.TOPOLOGY_LINKS,
    "point_edits": schemas.POINT_EDITS,
    "extract_zones": schemas.ZONES,
}
STORED_NAMES = TopologyNames("stored_ways", "stored_nodes", "stored_links")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return FolderStore(spark, data_dir).read(name, TABLES[name])


def stored_topology(spark: SparkSession, data_dir: str) -> Topology:
    return read_topology(FolderStore(spark, data_dir), STORED_NAMES)


def output_store(spark: SparkSession, output_dir: str | None) -> FolderStore:
    """Return a job's output store: `output_dir` if given, or a new folder under the shared checkpoint folder."""
    return FolderStore(spark, output_folder(spark, output_dir))
