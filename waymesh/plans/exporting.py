"""Jobs that export all or part of a stored topology."""

import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, expr, lit

from waymesh.conversion import export
from waymesh.functions.frames import union_all
from waymesh.functions.geodesy import has_valid_coordinates
from waymesh.functions.tags import entries_sql, sort_for_export_sql, joined_tags
from waymesh.functions.xml import XmlStyle, node_xml, way_xml
from waymesh.operators import document, extracts
from waymesh.operators.network import Network, join_with_commas, collect_ordered_refs
from waymesh.operators.ordering import rank_rows
from waymesh.operators.skew import repartition_if_small
from waymesh.operators.zones import covering_zones
from waymesh.session import run_concurrently, shuffle_partitions
from waymesh.sources.dataset import (
    STORED_NAMES,
    output_store,
    read_table,
    stored_topology,
)
from waymesh.sources.files import WorkFolder
from waymesh.sources.osm_import import import_osm
from waymesh.sources.osm_pbf import read_osm_pbf, write_osm_pbf
from waymesh.sources.osm_xml import read_checked_osm_xml, read_osm_xml
from waymesh.sources.scratch import (
    output_folder,
    releasing_scratch,
    stage,
    stage_concurrently,
)
from waymesh.sources.single_file import require_concat_support, write_file_per_key
from waymesh.sources.stores import CatalogStore, FolderStore
from waymesh.sources.topology_tables import DEFAULT_NAMES, TopologyNames, write_topology

log = logging.getLogger(__name__)

# Fixed metadata, so that rendered elements can be compared between runs.
REPEATABLE_STYLE = XmlStyle(user="test", timestamp=datetime(2024, 1, 1, tzinfo=UTC))

LONGEST_WAYS = """
    SELECT way_id, arc_uuid, coalesce(link_count, 0) AS link_count, coalesce(node_count, 0) AS node_count
    FROM stored_ways
    LEFT JOIN (
        SELECT way_id, count(*) AS link_count, count(DISTINCT node_id) AS node_count
        FROM stored_links GROUP BY way_id
    ) AS sizes USING (way_id)
    ORDER BY 3 DESC, way_id
"""


def file_listing(elements: DataFrame) -> DataFrame:
    """Return parsed OSM elements with their refs and tags formatted as strings."""
    tags = joined_tags(col("tags")).alias("tags")
    return elements.select(
        "seq", "kind", "id", "lat", "lon", join_with_commas("refs").alias("refs"), tags
    )


@releasing_scratch()
def _export_stored_topology(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    target = output_store(spark, output_dir)
    path = f"{target.folder}/network.osm"
    target.replace(
        "skipped_nodes",
        export(FolderStore(spark, data_dir), STORED_NAMES, path).skipped_nodes,
    )
    return path


def export_osm_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `network.osm` and the `skipped_nodes` table, and return the file's elements."""
    return file_listing(
        read_osm_xml(spark, _export_stored_topology(spark, data_dir, output_dir))
    )


def verify_osm_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the topology, validate the file's structure and order, and report data loss per stored element."""
    exported_elements = read_checked_osm_xml(
        spark, _export_stored_topology(spark, data_dir, output_dir)
    )
    return document.reconcile(
        Network(stored_topology(spark, data_dir)), exported_elements
    )


def export_from_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Copy the topology into new catalog tables bucketed by node, export from them, and return the file's refs.

    Bucketing lets this export and later jobs on the same tables join links to nodes without a shuffle.
    """
    folder = output_folder(spark, output_dir)
    prefix = f"topology_{uuid4().hex[:8]}"
    store = CatalogStore(spark, buckets or shuffle_partitions(spark), folder)
    names = TopologyNames(f"{prefix}_ways", f"{prefix}_nodes", f"{prefix}_links")
    path = f"{folder}/network.osm"
    write_topology(store, stored_topology(spark, data_dir), names)
    log.info("the bucketed tables are %s", names)
    export(store, names, path)
    return read_osm_xml(spark, path).select(
        "kind", "id", join_with_commas("refs").alias("refs")
    )


def import_osm_xml(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Import an OSM XML file into the raw tables `imported_ways` and `imported_points`, and return their union.

    If `path` is omitted, the stored topology is exported first, which shows what a round trip preserves.
    """
    target = output_store(spark, output_dir)
    names = ("imported_ways", "imported_points")
    import_osm(
        path or _export_stored_topology(spark, data_dir, target.folder), target, *names
    )
    ways, points = map(target.load, names)
    return union_all(
        ways.selectExpr(
            "'way' AS kind", "osm_id AS id", "geom", "missing_refs", "tags"
        ),
        points.selectExpr(
            "'node' AS kind", "node_id AS id", "geom", "0 AS missing_refs", "tags"
        ),
    ).withColumn("tags", joined_tags(expr(sort_for_export_sql(entries_sql("tags")))))


def export_osm_pbf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `network.osm.pbf` and list the elements decoded from it. Tag texts need no escaping there."""
    network = Network(stored_topology(spark, data_dir))
    path = f"{output_folder(spark, output_dir)}/network.osm.pbf"
    write_osm_pbf(
        network.places(), network.assemble(network.resolved_links(), whole=True), path
    )
    return file_listing(read_osm_pbf(spark, path))


def render_node_xml(
    spark: SparkSession, data_dir: str, style: XmlStyle = REPEATABLE_STYLE
) -> DataFrame:
    """Render the XML element for each node with valid coordinates."""
    nodes = read_table(spark, data_dir, STORED_NAMES.nodes).where(
        has_valid_coordinates()
    )
    return nodes.select("node_id", node_xml(style, "node_id").alias("xml"))


def render_way_xml(
    spark: SparkSession, data_dir: str, style: XmlStyle = REPEATABLE_STYLE
) -> DataFrame:
    """Render the XML element for each way that has a link to a stored node."""
    network = Network(stored_topology(spark, data_dir))
    return network.assemble(network.resolved_links(), whole=True).select(
        "way_id", way_xml(style, "way_id").alias("xml")
    )


def export_tag_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored tag, escaped for export."""
    nodes = read_table(spark, data_dir, STORED_NAMES.nodes)
    ways = read_table(spark, data_dir, STORED_NAMES.ways)
    return document.explode_escaped_tags(document.union_element_tags(nodes, ways))


def element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and exportable counts of nodes, ways and links."""
    return document.count_elements(Network(stored_topology(spark, data_dir)))


def export_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node and way that an export skips, with the reason."""
    return document.find_skipped_elements(Network(stored_topology(spark, data_dir)))


def node_export_slices(
    spark: SparkSession, data_dir: str, slices: int = 7
) -> DataFrame:
    """Rank all nodes in export order and assign them to equal-sized slices."""
    nodes = read_table(spark, data_dir, STORED_NAMES.nodes).drop("tags")
    return document.assign_slices(nodes, "node_id", slices).select(
        "node_id", "seq", "slice_no", "lon", "lat"
    )


def way_ref_slices(spark: SparkSession, data_dir: str, slices: int = 7) -> DataFrame:
    """Assign exported links to slices without splitting ways, and rank them within each slice."""
    refs = document.assign_ref_slices(Network(stored_topology(spark, data_dir)), slices)
    return refs.select("way_id", "position", "node_id", "slice_no", "seq")


def query_stored_tables(
    spark: SparkSession,
    data_dir: str,
    query: str = LONGEST_WAYS,
    table: str | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """Read a stored table by name, or run SQL on the stored tables. Defaults to the ways with the most links."""
    store = FolderStore(spark, data_dir)
    if table is not None:
        return store.fetch(table=table, limit=limit)
    store.expose(STORED_NAMES.ways, STORED_NAMES.nodes, STORED_NAMES.links)
    return store.fetch(query=query, limit=limit)


@releasing_scratch()
def renumber_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write nodes and links with consecutive node ids starting at 1, plus the `node_id_map` table.

    Returns each link's old and new node id. A link to a missing node gets a null new id; the link table
    keeps the original as `old_node_id`.
    """
    topology = stored_topology(spark, data_dir)
    target = output_store(spark, output_dir)
    ranked, _ = rank_rows(topology.nodes, ["node_id"], "new_node_id")
    id_map = ranked.select("node_id", "new_node_id")
    renames = {"node_id": "old_node_id", "new_node_id": "node_id"}
    links = (
        Network(topology)
        .join_by_node(topology.links, id_map, how="left")
        .withColumnsRenamed(renames)
    )
    stored_links, *_ = run_concurrently(
        spark,
        lambda: target.replace(
            DEFAULT_NAMES.links, links.select(*topology.links.columns, "old_node_id")
        ),
        lambda: target.replace(
            DEFAULT_NAMES.nodes,
            ranked.withColumnsRenamed(renames).select(*topology.nodes.columns),
        ),
        lambda: target.replace("node_id_map", id_map),
    )
    return stored_links.selectExpr(
        "way_id", "position", "old_node_id AS node_id", "node_id AS new_node_id"
    )


def zone_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `zone-<id>.osm` with complete ways for each zone that covers a node. Returns each extract's elements.

    Each run writes to a new `extracts-<unique name>` folder, then overwrites the `zone_manifest` table with the
    current file paths. Earlier folders are retained because readers may still be using them.
    """
    network = Network(stored_topology(spark, data_dir))
    target = output_store(spark, output_dir)
    folder = WorkFolder(spark, target.folder, "extracts").path
    require_concat_support(spark, folder)
    covered_nodes = covering_zones(
        repartition_if_small(network.places().drop("tags")),
        read_table(spark, data_dir, "extract_zones"),
    )
    extract_dfs = extracts.build_extracts(network, covered_nodes, ["zone_id"])
    nodes, ways = stage_concurrently(*extract_dfs)
    lines = document.render_osm_document(nodes, ways, XmlStyle(), key="zone_id").select(
        "zone_id", "xml"
    )
    log.info(
        "wrote %d extracts",
        len(write_file_per_key(lines, "zone_id", folder, "zone-{}.osm")),
    )
    path = concat(lit(f"{folder}/zone-"), "zone_id", lit(".osm"))
    target.replace(
        "zone_manifest",
        nodes.groupBy("zone_id")
        .agg(count("*").alias("nodes"))
        .withColumn("path", path),
    )
    return union_all(
        nodes.selectExpr("zone_id", "'node' AS kind", "node_id AS id", "inside"),
        ways.where("chunk = 0").selectExpr(
            "zone_id", "'way' AS kind", "way_id AS id", "inside"
        ),
    )


@releasing_scratch()
def tile_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `tiles` table, with one self-contained partition per map tile, and its `tile_manifest`."""
    target = output_store(spark, output_dir)
    elements = extracts.build_tile_extracts(Network(stored_topology(spark, data_dir)))
    tiles = target.replace(
        "tiles",
        elements.hint("rebalance", *extracts.TILE_KEYS),
        partition_by=extracts.TILE_KEYS,
    )
    return target.replace("tile_manifest", extracts.tile_manifest(tiles))


def sample_test_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_in: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Write a deterministic sample of complete ways, stratified by road class, as a valid topology.

    Returns the sampled ways.
    """
    topology = stored_topology(spark, data_dir)
    sampled_ways = stage(extracts.sample_ways_by_class(Network(topology), one_in, seed))
    sampled_topology = write_topology(
        output_store(spark, output_dir),
        extracts.restrict_to_ways(topology, sampled_ways.select("way_id")),
    )
    way_refs = sampled_topology.links.groupBy("way_id").agg(collect_ordered_refs())
    return sampled_ways.join(way_refs, "way_id").withColumn(
        "refs", join_with_commas("refs")
    )
