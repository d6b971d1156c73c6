"""Jobs that convert raw geometries to topology tables and OSM files."""

import json
import logging
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, expr, lit, size, when

from waymesh.config import Config
from waymesh.conversion import build, convert
from waymesh.functions.frames import union_all
from waymesh.functions.geometry import (
    explode_vertices,
    vertex_path,
    with_parsed_geometry,
)
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.functions.tags import joined_tags, non_null_tags
from waymesh.functions.xml import XmlStyle
from waymesh.operators.document import render_osm_document
from waymesh.operators.network import Network, join_with_commas
from waymesh.operators.points import valid_points
from waymesh.operators.relations import split_into_parts
from waymesh.operators.repair import repair
from waymesh.operators.skew import salted_join, repartition_if_small
from waymesh.operators.topology import (
    node_usage,
    place_nodes,
    renumber_sources,
    valid_ways,
    derive_topology,
)
from waymesh.operators.validation import rejected_records, rejected_ways
from waymesh.operators.ways import (
    validate_ways,
    link_by_uuid,
    filter_linked_ways,
    links_from_raw_ways,
)
from waymesh.plans.exporting import file_listing
from waymesh.session import run_concurrently
from waymesh.sources import schemas
from waymesh.sources.dataset import output_store, read_table
from waymesh.sources.dumps import DumpStore, read_dump
from waymesh.sources.osm_xml import read_members, read_osm_xml, write_osm_xml
from waymesh.sources.scratch import output_folder, stage, stage_concurrently
from waymesh.sources.stores import FolderStore, TableStore
from waymesh.sources.topology_tables import DEFAULT_NAMES, write_topology

log = logging.getLogger(__name__)

_OUTPUT_TABLES = {
    "output_ways": DEFAULT_NAMES.ways,
    "output_nodes": DEFAULT_NAMES.nodes,
    "output_waysnodes": DEFAULT_NAMES.links,
}

# Default conversion config. The fixed bounding box around France goes in the file header and does not filter data.
TEXT_CONFIG = json.dumps(
    {
        "input_ways": "input_ways",
        "input_nodes": "input_points",
        **_OUTPUT_TABLES,
        "coordinates_resolution": 6,
        "coordinates_prime": 8005121,
        "bounds": {
            "minlat": 42.532012,
            "minlon": -4.845629,
            "maxlat": 51.811700,
            "maxlon": 9.241046,
        },
    }
)

# The binary source has lower coordinate precision and no points. This prime avoids same-layer collisions.
BINARY_CONFIG = json.dumps(
    {
        "input_ways": "binary_ways",
        **_OUTPUT_TABLES,
        "coordinates_resolution": 5,
        "coordinates_prime": 180000017,
    }
)

# Seven decimal places, with the first prime above ten million to satisfy config validation.
FINE_GRID = Grid(resolution=7, prime=10_000_019)


def _run_conversion(
    spark: SparkSession, config: str, data_dir: str, output_dir: str | None
) -> DataFrame:
    target = output_store(spark, output_dir)
    path = f"{target.folder}/network.osm"
    convert(config, FolderStore(spark, data_dir), path, target=target)
    return read_osm_xml(spark, path)


def convert_to_osm_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the raw ways and points to topology tables and `network.osm`, and return the file's elements."""
    return file_listing(_run_conversion(spark, TEXT_CONFIG, data_dir, output_dir))


def convert_binary_ways(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the binary ways with their own grid and no points, and return the file's elements."""
    return _run_conversion(spark, BINARY_CONFIG, data_dir, output_dir).select(
        "seq",
        "kind",
        "id",
        "lat",
        "lon",
        join_with_commas("refs").alias("refs"),
        size("tags").alias("tag_count"),
    )


def convert_in_store(store: TableStore, output_dir: str | None = None) -> DataFrame:
    """Convert the raw tables in a store, such as a database, and return the OSM file's elements.

    The three topology tables are written to the same store.
    """
    path = f"{output_folder(store.spark, output_dir)}/network.osm"
    convert(TEXT_CONFIG, store, path)
    return file_listing(read_osm_xml(store.spark, path))


def convert_dumps(
    spark: SparkSession,
    dump_dir: str,
    config: Config,
    output_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Convert a folder of dumps to topology dumps and an OSM file, by default `network.osm` in the output folder.

    Returns each dumped link joined to its node, with both points in the hex encoding that PostGIS loads.
    """
    target = DumpStore(spark, output_folder(spark, output_dir))
    names = config.outputs
    convert(
        config,
        DumpStore(spark, dump_dir),
        path or f"{target.folder}/network.osm",
        target=target,
    )
    links, nodes = run_concurrently(
        spark, lambda: target.load(names.links), lambda: target.load(names.nodes)
    )
    nodes = nodes.select(
        "node_id", col("node").alias("node_hex"), _tags_as_text().alias("node_tags")
    )
    return salted_join(links, nodes, "node_id").selectExpr(
        "way_id",
        "position",
        "node_id",
        "arc_uuid",
        "node AS vertex_hex",
        "node_hex",
        "node_tags",
    )


def _tags_as_text() -> Column:
    return when(expr("tags IS NOT NULL"), joined_tags(non_null_tags()))


class SimulatedFailure(Exception):
    """Raised to interrupt a conversion when testing failure recovery."""


def convert_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery by failing a conversion while it overwrites earlier output, then rerunning it.

    The failure leaves new ways and links with stale nodes. Returns ref and tag counts per element of the final file.
    """
    source = FolderStore(spark, data_dir)
    target = output_store(spark, output_dir)
    path = f"{target.folder}/network.osm"

    def fail_before_nodes(step: str) -> None:
        if step == DEFAULT_NAMES.nodes:
            raise SimulatedFailure(step)

    convert(Config("binary_ways"), source, path, target=target)
    try:
        convert(TEXT_CONFIG, source, path, target=target, progress=fail_before_nodes)
    except SimulatedFailure:
        log.warning(
            "the conversion %s; starting it again", target.note(DEFAULT_NAMES.status)
        )
    convert(TEXT_CONFIG, source, path, target=target)
    return read_osm_xml(spark, path).selectExpr(
        "kind",
        "id",
        "coalesce(array_size(refs), 0) AS ref_count",
        "size(tags) AS tag_count",
    )


def resume_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery by failing a conversion after its tables are written, then resuming it in a second run.

    Returns the file's elements with their refs, and the number of tables the second run rebuilt.
    """
    source = FolderStore(spark, data_dir)
    target = output_store(spark, output_dir)
    path, steps = f"{target.folder}/network.osm", []

    def fail_before_export(step: str) -> None:
        if step == path:
            raise SimulatedFailure(step)

    with suppress(SimulatedFailure):
        convert(TEXT_CONFIG, source, path, target=target, progress=fail_before_export)
    convert(TEXT_CONFIG, source, path, target=target, progress=steps.append)
    tables_rebuilt = lit(len(steps) - 1).alias("tables_rebuilt")
    return read_osm_xml(spark, path).select(
        "kind", "id", join_with_commas("refs").alias("refs"), tables_rebuilt
    )


def build_topology(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Write the way, node and link tables and validate their keys. Returns each link joined to its node."""
    ways = read_table(spark, data_dir, "input_ways")
    points = read_table(spark, data_dir, "input_points")
    topology = build(
        ways, points, output_store(spark, output_dir), grid=grid, check_keys=True
    )
    nodes = topology.nodes.select(
        "node_id",
        col("lon").alias("node_lon"),
        col("lat").alias("node_lat"),
        _tags_as_text().alias("node_tags"),
    )
    links = Network(topology).join_by_node(topology.links, nodes)
    return links.select(
        "way_id",
        "position",
        "node_id",
        "arc_uuid",
        "lon",
        "lat",
        "node_lon",
        "node_lat",
        "node_tags",
    )


def build_from_dumps(
    spark: SparkSession,
    ways_csv: str,
    points_json: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Write a topology from a CSV dump of ways and a JSON Lines dump of points. Returns usage counts per node."""
    ways, points = run_concurrently(
        spark,
        lambda: read_dump(spark, ways_csv, "csv", schemas.WAYS),
        lambda: read_dump(spark, points_json, "json", schemas.POINTS),
    )
    parse_rejects = [
        rejected_records(ways.unreadable, "way"),
        rejected_records(points.unreadable, "point"),
    ]
    topology = build(
        ways.rows,
        points.rows,
        output_store(spark, output_dir),
        grid=grid,
        earlier_rejects=parse_rejects,
    )
    tag_count = when(expr("tags IS NOT NULL"), size(non_null_tags())).alias("tag_count")
    usage = node_usage(topology.links).select("node_id", "link_count", "way_count")
    return topology.nodes.join(usage, "node_id").select(
        "node_id", "lon", "lat", "link_count", "way_count", tag_count
    )


def merge_two_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Write a merged topology of both sources with new way ids. Returns each node with its way count per source."""
    target = output_store(spark, output_dir)
    sources = {
        name: read_table(spark, data_dir, f"{name}_ways")
        for name in ("input", "binary")
    }
    validated = dict(
        zip(
            sources,
            stage_concurrently(
                *(validate_ways(ways, grid) for ways in sources.values())
            ),
        )
    )
    rejects = union_all(
        *(rejected_ways(sources[name], validated[name], name) for name in sources)
    )
    topology, _ = run_concurrently(
        spark,
        lambda: write_topology(
            target,
            derive_topology(
                renumber_sources(validated), grid=grid, keep=("source", "source_id")
            ),
        ),
        lambda: target.replace(DEFAULT_NAMES.rejects, rejects),
    )
    ways_by_node = (
        topology.links.select("node_id", "way_id", "source")
        .distinct()
        .groupBy("node_id")
    )
    way_counts = ways_by_node.agg(
        *(expr(f"count_if(source = '{name}') AS {name}_way_count") for name in sources)
    )
    return topology.nodes.drop("tags").join(way_counts, "node_id")


def repair_connectivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reach_m: float = 1.0,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Write the `repaired_ways` table and its topology.

    Returns one row per linked raw way with its repairs, original link count, and resulting way and link counts.
    """
    ways = read_table(spark, data_dir, "input_ways")
    target = output_store(spark, output_dir)
    validated = stage(validate_ways(ways, grid))
    repair_result = repair(ways, validated, reach_m, grid)
    repaired = target.replace("repaired_ways", repair_result.ways)
    link_counts = (
        build(repaired, None, target, grid=grid)
        .links.groupBy(col("way_id").alias("osm_id"))
        .count()
    )
    after = (
        repaired.selectExpr("osm_id", "source_id AS way_id")
        .distinct()
        .join(link_counts, "osm_id")
        .groupBy("way_id")
    )
    after = after.agg(
        expr("int(count(*)) AS ways_after"), expr("int(sum(count)) AS links_after")
    )
    before = filter_linked_ways(validated).selectExpr(
        "way_id", "size(vertices) AS links_before"
    )
    return (
        repair_result.repairs.join(before, "way_id", "right")
        .join(after, "way_id", "left")
        .fillna(0)
    )


def multipart_relations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Write `parts.osm` with holes and multipart geometries as relations of ways, and return the file's ways."""
    ways = read_table(spark, data_dir, "input_ways")
    target = output_store(spark, output_dir)
    path = f"{target.folder}/parts.osm"
    validated = stage(validate_ways(ways, grid))
    topology, relations = split_into_parts(validated, grid)
    network = Network(topology)
    document = render_osm_document(
        network.nodes, network.assemble(network.links), XmlStyle(), relations=relations
    )
    run_concurrently(
        spark,
        lambda: write_osm_xml(document, path),
        lambda: target.replace("quarantine", rejected_ways(ways, validated)),
    )
    exported_ways = (
        read_osm_xml(spark, path)
        .where("kind = 'way'")
        .select("id", join_with_commas("refs").alias("refs"))
    )
    return exported_ways.join(
        read_members(spark, path).withColumnRenamed("ref", "id"), "id", "left"
    ).selectExpr(
        "coalesce(relation_id, id) AS osm_id",
        "coalesce(member_no, 1) AS part_no",
        "id AS way_id",
        "refs",
        "type AS relation_type",
        "nullif(role, '') AS role",
    )


def accepted_ways(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Return the ways that a conversion would store, with their link counts and the layers parsed from their tags."""
    link_count = "if(arc_uuid IS NULL, 0, size(vertices)) AS link_count"
    validated = validate_ways(read_table(spark, data_dir, "input_ways"), grid)
    return valid_ways(validated, "way_layer", "start_layer", link_count)


def explode_way_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode text geometries into one row per vertex, with its sequential position and path."""
    geometries = with_parsed_geometry(
        repartition_if_small(read_table(spark, data_dir, "input_ways"))
    )
    vertices = explode_vertices(geometries, "osm_id", "kind", "paths")
    path = array_join(vertex_path().cast("array<string>"), ".").alias("path")
    return vertices.select("osm_id", "kind", "position", path, "lon", "lat")


def decode_binary_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary geometries into one row per vertex, or a single status row if there are no vertices."""
    geometries = with_parsed_geometry(read_table(spark, data_dir, "binary_ways"))
    return geometries.selectExpr(
        "osm_id",
        "status",
        "kind",
        "srid",
        "posexplode_outer(vertices) AS (index, vertex)",
    ).selectExpr(
        "osm_id",
        "status",
        "if(status = 'ok', kind, NULL) AS kind",
        "if(status = 'ok', srid, NULL) AS srid",
        "index + 1 AS position",
        "vertex.lon",
        "vertex.lat",
    )


def join_vertices_to_ways(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Build links by joining the separate vertex table to ways on UUID."""
    return link_by_uuid(
        read_table(spark, data_dir, "arc_vertices"),
        read_table(spark, data_dir, "input_ways"),
        grid,
    )


def fine_resolution_nodes(
    spark: SparkSession, data_dir: str, grid: Grid = FINE_GRID
) -> DataFrame:
    """Return nodes on a grid finer than the node id's unit, with counts of links and distinct matching points."""
    nodes = place_nodes(
        links_from_raw_ways(read_table(spark, data_dir, "input_ways"), grid),
        link_count=count("*"),
    )
    points = valid_points(read_table(spark, data_dir, "input_points").distinct(), grid)
    point_counts = points.groupBy(col("point_key").alias("node_id")).agg(
        count("*").alias("point_count")
    )
    return nodes.join(point_counts, "node_id", "left").fillna({"point_count": 0})
