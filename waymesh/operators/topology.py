"""Build the way, node and link tables from validated way rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.functions.sql import let
from waymesh.operators.ordering import rank_rows
from waymesh.operators.points import validate_points, tag_nodes
from waymesh.operators.ways import (
    validate_ways,
    filter_linked_ways,
    way_links,
    way_refs,
    with_lower_uuid,
)
from waymesh.sources import schemas
from waymesh.sources.topology_tables import Topology

# Sort key for a node's links; the minimum determines the node's coordinates.
LINK_PRECEDENCE = "struct(way_id, position, lon, lat)"


def place_nodes(links: DataFrame, **aggregations: Column) -> DataFrame:
    """Return one row per `node_id` with `aggregations` and the unrounded vertex of its lowest (way, position) link."""
    nodes = links.groupBy("node_id").agg(
        F.expr(f"min({LINK_PRECEDENCE}) AS first_link"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    return nodes.select("node_id", "first_link.lon", "first_link.lat", *aggregations)


def node_visits(links: DataFrame, *keep: str) -> DataFrame:
    """Return one row per way and node, with the way's first link to that node and its number of `visits`."""
    visits = links.groupBy("way_id", "node_id", *keep).agg(
        F.expr("min(struct(position, lon, lat)) AS first_link"),
        count("*").alias("visits"),
    )
    return visits.select("way_id", "node_id", *keep, "first_link.*", "visits")


def node_visits_from_ways(
    validated_ways: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Compute `node_visits` from validated ways. Each row holds all of a way's vertices, so no shuffle is needed."""
    links_sql = """sort_array(transform(arrays_zip(refs, vertices), (pair, index) -> named_struct(
        'node_id', pair.refs, 'position', index + 1, 'lon', pair.vertices.lon, 'lat', pair.vertices.lat)))"""
    starts_sql = "filter(sequence(0, size(links) - 1), link -> NOT links[link].node_id <=> get(links, link - 1).node_id)"
    visits_sql = """transform(starts, (link, run) -> named_struct(
        'first_link', links[link], 'visits', bigint(coalesce(get(starts, run + 1), size(links)) - link)))"""
    ways = filter_linked_ways(validated_ways).withColumn("refs", way_refs(grid))
    visits = ways.selectExpr(
        "way_id",
        f"inline({let('links', links_sql, let('starts', starts_sql, visits_sql))})",
    )
    return visits.select("way_id", "first_link.*", "visits")


def node_usage(links: DataFrame) -> DataFrame:
    """Return each node with its coordinates, `link_count` and `way_count`."""
    return place_nodes(
        node_visits(links), link_count=F.sum("visits"), way_count=count("*")
    )


def valid_ways(validated_ways: DataFrame, *keep: str) -> DataFrame:
    """Build the way table from all valid ways, linked or not, replacing null tags with an empty JSON object."""
    valid_df = with_lower_uuid(validated_ways.where("fault IS NULL"))
    return valid_df.selectExpr(
        "way_id", "arc_uuid", "geom", "coalesce(tags, '{}') AS tags", *keep
    )


def derive_topology(
    validated_ways: DataFrame,
    validated_points: DataFrame | None = None,
    grid: Grid = DEFAULT_GRID,
    keep: tuple[str, ...] = (),
) -> Topology:
    """Build the topology from validated ways and points, passing the `keep` columns through to ways and links."""
    links = way_links(validated_ways, grid, keep).select(*schemas.TOPOLOGY_LINKS, *keep)
    return Topology(
        valid_ways(validated_ways, *keep),
        tag_nodes(place_nodes(links), validated_points),
        links,
    )


def connect(
    ways: DataFrame, points: DataFrame | None = None, grid: Grid = DEFAULT_GRID
) -> Topology:
    """Build the topology from a raw way table and an optional point table, as lazy DataFrames."""
    return derive_topology(
        validate_ways(ways, grid),
        None if points is None else validate_points(points, grid),
        grid,
    )


def renumber_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Union the valid ways of several validated sources and assign consecutive ids, adding `source` and `source_id`.

    New ids are ordered by source and then by original id, so an earlier source determines the coordinates
    of nodes that it shares with a later one. Binary geometries are hex-encoded.
    """
    columns = [
        "arc_uuid",
        "tags",
        "status",
        "vertices",
        "way_layer",
        "start_layer",
        "fault",
    ]
    combined = None
    for source_index, (source, validated_ways) in enumerate(sources.items()):
        source_ways = validated_ways.where("fault IS NULL").select(
            lit(source_index).alias("source_no"),
            lit(source).alias("source"),
            col("way_id").alias("source_id"),
            geom_as_text(validated_ways),
            *columns,
        )
        combined = (
            source_ways if combined is None else combined.unionByName(source_ways)
        )
    ranked, _ = rank_rows(combined, ["source_no", "source_id"], "way_id")
    return ranked.drop("source_no")


def geom_as_text(df: DataFrame) -> Column:
    """Return the `geom` column of `df`, hex-encoded if it is binary."""
    return (
        F.hex("geom") if dict(df.dtypes)["geom"] == "binary" else col("geom")
    ).alias("geom")
