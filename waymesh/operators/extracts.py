"""Extract self-contained subsets of a topology by area or by sampling."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from waymesh.functions.frames import union_all
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.operators.network import Network
from waymesh.operators.ordering import with_window_columns
from waymesh.operators.skew import hot_keys
from waymesh.sources.scratch import stage, stage_concurrently
from waymesh.sources.topology_tables import Topology

TILE_KEYS = ["tile_x", "tile_y"]


class Extracts(NamedTuple):
    """Located nodes and assembled ways per area, flagged as `inside` if fully contained in that area."""

    nodes: DataFrame
    ways: DataFrame


def _find_area_members(
    network: Network, area_nodes: DataFrame, area_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each area's nodes and way ids with an `inside` flag, plus the node sequence entries of all ways."""
    area_nodes = area_nodes.select(*area_keys, "node_id")
    area_nodes, entries = stage_concurrently(area_nodes, network.entries())
    intersecting_ways = network.join_by_node(
        entries.select("way_id", "position", "node_id"), area_nodes
    )
    intersecting_ways = stage(
        intersecting_ways.groupBy(*area_keys, "way_id").agg(
            count("*").alias("covered_entries")
        )
    )

    referenced_nodes = network.join_by_way(
        entries.select("way_id", "node_id"), intersecting_ways
    ).selectExpr(*area_keys, "node_id", "false AS inside")
    members = union_all(area_nodes.withColumn("inside", lit(True)), referenced_nodes)
    nodes = members.groupBy(*area_keys, "node_id").agg(F.max("inside").alias("inside"))

    entry_counts = entries.groupBy("way_id").agg(count("*").alias("entries"))
    ways = intersecting_ways.join(entry_counts, "way_id").selectExpr(
        *area_keys, "way_id", "covered_entries = entries AS inside"
    )
    return network.join_by_node(nodes, network.places()), ways, entries


def build_extracts(
    network: Network, area_nodes: DataFrame, area_keys: Sequence[str]
) -> Extracts:
    """Build an extract per area from its nodes, every way through them, and all nodes of those ways.

    `area_nodes` has one row per `area_keys` value and `node_id`. A way's refs include only its located nodes,
    so they all resolve.
    """
    nodes, ways, entries = _find_area_members(network, area_nodes, area_keys)
    return Extracts(nodes, network.join_by_way(network.assemble(entries), ways))


def build_tile_extracts(network: Network, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Build one extract per map tile, as `node`, `way` and `ref` rows.

    A `node` is `inside` the tile that contains it, but may also be referenced from others. A `way` has its tags,
    plus one `ref` row with its id for each `step` of its node sequence, regardless of length.
    """
    node_tiles = network.places().select(
        grid.tile("lon").alias("tile_x"), grid.tile("lat").alias("tile_y"), "node_id"
    )
    nodes, ways, entries = _find_area_members(network, node_tiles, TILE_KEYS)
    numbered_refs = network.along_ways(
        entries, "position", "node_id", running={"step": "1"}
    )
    return union_all(
        nodes.selectExpr(
            "'node' AS kind",
            "node_id AS id",
            "inside",
            "lon",
            "lat",
            "tags",
            *TILE_KEYS,
        ),
        ways.join(network.ways, "way_id").selectExpr(
            "'way' AS kind", "way_id AS id", "inside", "tags", *TILE_KEYS
        ),
        network.join_by_way(numbered_refs, ways).selectExpr(
            "'ref' AS kind", "way_id AS id", "step", "node_id AS ref", *TILE_KEYS
        ),
    ).select("kind", "id", "inside", "lon", "lat", "tags", "step", "ref", *TILE_KEYS)


def tile_manifest(elements: DataFrame) -> DataFrame:
    """Return each tile's element counts and the bounding box of the nodes inside it."""
    bounds_columns = (
        expr(f"{agg_name}(if(inside, {axis}, NULL)) AS {agg_name}_{axis}")
        for agg_name in ("min", "max")
        for axis in ("lon", "lat")
    )
    return elements.groupBy(*TILE_KEYS).agg(
        expr("count_if(kind = 'node' AND inside) AS home_nodes"),
        expr("count_if(kind = 'node' AND NOT inside) AS guest_nodes"),
        expr("count_if(kind = 'way') AS way_count"),
        *bounds_columns,
    )


def sample_ways_by_class(network: Network, one_in: int, seed: int) -> DataFrame:
    """Draw a stratified sample of exactly ceil(n / `one_in`) ways per road class, with n as `group_size`.

    Only ways with located nodes are counted and sampled. Ways are ranked by a seeded hash of their id, so the
    sample is uniform and independent of row order.
    """
    way_classes = network.roads().selectExpr(
        "way_id",
        "coalesce(highway, '') AS highway",
        f"xxhash64({seed}L, way_id) AS lot",
    )
    candidates = stage(
        way_classes.join(
            network.placed_links().select("way_id").distinct(), "way_id", "left_semi"
        )
    )
    ranked = with_window_columns(
        candidates,
        "highway",
        ["lot", "way_id"],
        split=bool(hot_keys(candidates, "highway")),
        running={"rank": "1"},
        totals={"group_size": "1"},
    )
    return ranked.where(f"(rank - 1) * {one_in} < group_size").select(
        "way_id", "highway", "group_size"
    )


def restrict_to_ways(topology: Topology, way_ids: DataFrame) -> Topology:
    """Filter the topology to the given ways, their links to located nodes, and the nodes those links reference."""
    network = Network(topology)
    links = network.join_by_way(topology.links, way_ids, "left_semi")
    links = stage(
        network.join_by_node(links, network.places(), how="left_semi").select(
            *topology.links.columns
        )
    )
    nodes = topology.nodes.join(
        links.select("node_id").distinct(), "node_id", "left_semi"
    )
    return Topology(topology.ways.join(way_ids, "way_id", "left_semi"), nodes, links)
