"""Road network views of a stored topology.

A way's *node sequence* is its referenced nodes that have valid coordinates, ordered by (position, node id).
A *segment* is two consecutive, distinct nodes in that sequence. An *edge* is an unordered pair of nodes
connected by a segment, and an *arc* is a direction in which a segment may be travelled.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, first, greatest, least, lit, when

from waymesh.functions.frames import estimated_bytes, union_all
from waymesh.functions.geodesy import (
    FROM,
    TO,
    distance_m,
    has_valid_coordinates,
    z_order,
)
from waymesh.functions.tags import tag_text, tag_texts
from waymesh.operators.ordering import with_window_columns
from waymesh.operators.skew import HotKeys, hot_keys, salted_join
from waymesh.session import hot_key_rows, shuffle_partitions
from waymesh.sources.topology_tables import BucketedTopology, Topology

# Rendering ways is expensive per byte, so use smaller range partitions than Spark would choose.
_MIN_RANGE_BYTES = 256 << 10
_SEGMENTS_PER_CHUNK = 1024


def with_locality(segments: DataFrame) -> DataFrame:
    """Add a Z-order `locality` key for partitioning a graph into compact blocks. Node 0 has no real location.

    Each chunk of a way uses the key of its first segment, so even a way with scattered coordinates rarely
    changes blocks.
    """
    z_value = when(expr("to_node = 0"), z_order(FROM)).otherwise(z_order(TO))
    window = Window.partitionBy(
        "way_id", expr(f"step div {_SEGMENTS_PER_CHUNK}")
    ).orderBy("step")
    return segments.withColumn(
        "locality",
        first(z_value).over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


class Network:
    """Lazy views of a topology. All joins on node or way id go through this class, so hot keys are always salted."""

    def __init__(self, topology: Topology):
        self.ways = topology.ways
        self.nodes = topology.nodes
        self.links = topology.links.select("way_id", "position", "node_id")
        self._layout = (
            topology.layout if isinstance(topology, BucketedTopology) else None
        )

    @cached_property
    def hot_nodes(self) -> HotKeys:
        return hot_keys(self.links, "node_id")

    @cached_property
    def hot_ways(self) -> HotKeys:
        return hot_keys(self.links, "way_id")

    def join_by_node(
        self, df: DataFrame, lookup: DataFrame, on: str = "node_id", how: str = "inner"
    ) -> DataFrame:
        """Join link-derived rows to a lookup table keyed by `node_id`, using their column `on` as the join key."""
        return salted_join(
            df, lookup.withColumnRenamed("node_id", on), on, self.hot_nodes, how
        )

    def join_by_way(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join link-derived rows to a lookup table keyed by `way_id`."""
        return salted_join(df, lookup, ["way_id", *also_on], self.hot_ways, how)

    def with_ends(self, edges: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
        """Look up node columns for both endpoints of each edge, as `src_<column>` and `dst_<column>`."""
        for endpoint in ("src", "dst"):
            renamed = nodes.selectExpr(
                "node_id", *(f"{name} AS {endpoint}_{name}" for name in columns)
            )
            edges = self.join_by_node(edges, renamed, endpoint)
        return edges

    def along_ways(self, df: DataFrame, *order_by: str, **columns: Any) -> DataFrame:
        """Apply `with_window_columns` partitioned by `way_id`."""
        return with_window_columns(
            df, "way_id", order_by, split=bool(self.hot_ways), **columns
        )

    def places(self) -> DataFrame:
        """Return the nodes with valid coordinates."""
        return self.nodes.where(has_valid_coordinates())

    def depots(self) -> DataFrame:
        """Return `node_id`, `lon` and `lat` for depot nodes with valid coordinates."""
        return self.places().where(tag_text("amenity") == "depot").drop("tags")

    def roads(self) -> DataFrame:
        """Return each way's `highway` tag and whether it may be travelled `forward` and `backward`."""
        return self.ways.select(
            "way_id", tag_texts(highway="highway", oneway="oneway").alias("tag")
        ).selectExpr(
            "way_id",
            "tag.highway",
            "coalesce(tag.oneway != '-1', true) AS forward",
            "coalesce(tag.oneway NOT IN ('yes', 'True'), true) AS backward",
        )

    def _links_with(self, nodes: DataFrame, how: str = "inner") -> DataFrame:
        return (
            self._layout.join(nodes, how)
            if self._layout
            else self.join_by_node(self.links, nodes, how=how)
        )

    def resolved_links(self) -> DataFrame:
        """Return links whose node exists, with or without valid coordinates. Their way may be missing."""
        return self._links_with(self.nodes.select("node_id"), "left_semi")

    def placed_links(self) -> DataFrame:
        """Return links whose node has valid coordinates, with its `lon` and `lat`. Their way may be missing."""
        return self._links_with(self.places().drop("tags"))

    def of_stored_ways(self, df: DataFrame) -> DataFrame:
        return self.join_by_way(df, self.ways.select("way_id"), "left_semi")

    def entries(self) -> DataFrame:
        """Return the entries of every way's node sequence, unordered."""
        return self.of_stored_ways(self.placed_links())

    def _steps(self) -> DataFrame:
        entries = self.placed_links().withColumnsRenamed(
            {"node_id": "to_node", "lon": "to_lon", "lat": "to_lat"}
        )
        lag_columns = {
            "from_node": "to_node",
            "from_lon": "to_lon",
            "from_lat": "to_lat",
        }
        steps = self.along_ways(
            entries, "position", "to_node", running={"step": "1"}, previous=lag_columns
        )
        return steps.drop("position").withColumn(
            "length_m", coalesce(distance_m(FROM, TO), lit(0.0))
        )

    def steps(self) -> DataFrame:
        """Pair each node sequence entry with its predecessor, adding a 1-based `step` and `length_m`.

        The current entry is `to_node`, `to_lon` and `to_lat`; the `from_` columns are null for the first step.
        """
        return self.of_stored_ways(self._steps())

    def road_steps(self) -> DataFrame:
        """Return the steps joined with the columns of `roads`."""
        return self.join_by_way(self._steps(), self.roads())

    def stops(self) -> DataFrame:
        """Return the steps with consecutive duplicate nodes removed."""
        return self.steps().where("NOT from_node <=> to_node")

    def segments(self) -> DataFrame:
        return self.steps().where("from_node != to_node")

    def road_segments(self) -> DataFrame:
        return self.road_steps().where("from_node != to_node")

    def edges(self) -> DataFrame:
        """Return one row per edge: the lower id `src`, the higher id `dst`, and its `locality`."""
        endpoints = least("from_node", "to_node").alias("src"), greatest(
            "from_node", "to_node"
        ).alias("dst")
        return (
            with_locality(self.segments())
            .groupBy(*endpoints)
            .agg(F.min("locality").alias("locality"))
        )

    def arcs(self) -> DataFrame:
        """Return one row per segment and permitted direction: `src`, `dst`, length as `weight`, and `locality`."""
        directions = """inline(array(
            named_struct('src', from_node, 'dst', to_node, 'permitted', forward),
            named_struct('src', to_node, 'dst', from_node, 'permitted', backward)))"""
        segments = with_locality(self.road_segments())
        return (
            segments.selectExpr(directions, "length_m AS weight", "locality")
            .where("permitted")
            .drop("permitted")
        )

    def assemble(self, links: DataFrame, whole: bool = False) -> DataFrame:
        """Return the stored ways referenced by `links`, with their `tags` and ordered node ids as `refs`.

        Very long ways are split into rows with a 0-based `chunk` index, and `closes` flags the last chunk.
        Set `whole` if the output format requires a single row per way.
        """
        links = links.select("way_id", "position", "node_id")
        ways = self.ways.select("way_id", "tags")
        if not whole and self.hot_ways:
            chunk_size = hot_key_rows(links.sparkSession)
            ranked = self.along_ways(
                links,
                "position",
                "node_id",
                running={"rank": "1"},
                totals={"total": "1"},
            )
            chunk = f"int((rank - 1) div {chunk_size})"
            last_chunk = f"int((total - 1) div {chunk_size})"
            chunks = ranked.groupBy(
                "way_id",
                expr(f"{chunk} AS chunk"),
                expr(f"{chunk} = {last_chunk} AS closes"),
            )
            return chunks.agg(collect_ordered_refs()).join(ways, "way_id")
        # A single range shuffle on way id covers the join, the aggregation and any downstream sort by way.
        combined = union_all(links, ways)
        partitions = min(
            shuffle_partitions(combined.sparkSession),
            1 + estimated_bytes(combined) // _MIN_RANGE_BYTES,
        )
        return (
            combined.repartitionByRange(partitions, "way_id")
            .groupBy("way_id")
            .agg(
                collect_ordered_refs(),
                F.max("tags").alias("tags"),
                expr("any(node_id IS NULL) AS is_stored"),
            )
            .where("is_stored AND size(refs) > 0")
            .selectExpr("way_id", "0 AS chunk", "true AS closes", "refs", "tags")
        )


def collect_ordered_refs() -> Column:
    """Aggregate links into `refs`, an array of node ids ordered by (position, node id)."""
    link_sql = "CASE WHEN node_id IS NOT NULL THEN struct(position, node_id) END"
    return expr(f"sort_array(collect_list({link_sql})).node_id AS refs")


def join_with_commas(ids: str) -> Column:
    return expr(f"array_join(CAST({ids} AS ARRAY<STRING>), ',')")
