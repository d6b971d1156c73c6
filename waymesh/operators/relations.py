"""Split multipart geometries into one way per part plus a relation, so no spurious segment connects the parts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from waymesh.functions.frames import union_all
from waymesh.functions.geometry import explode_vertices
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.functions.tags import merge_tags
from waymesh.operators.ordering import rank_rows, find_unused_id_range
from waymesh.operators.points import tag_nodes
from waymesh.operators.skew import salted_join
from waymesh.operators.topology import place_nodes
from waymesh.operators.ways import filter_linked_ways, snap_vertices
from waymesh.sources.scratch import stage
from waymesh.sources.topology_tables import Topology

# Matches a non-empty point or linestring, either standalone or within a multi-geometry.
_NO_RING = r"(?i)(?:POINT|LINESTRING)[\sZM]*+\((?:[\s(,]|EMPTY)*+[-+.\d]"


class MultipartTopology(NamedTuple):
    """A topology with one way per part, and its `relations`: `id`, `tags` and `members` with `ref` and `role`."""

    topology: Topology
    relations: DataFrame


def split_into_parts(
    validated: DataFrame, grid: Grid = DEFAULT_GRID
) -> MultipartTopology:
    """Create a way for each point, line and ring of the staged, validated WKT ways. Vertices keep their node ids.

    A single-part geometry keeps its row's id and tags. Otherwise the parts get unused ids and no tags, and the row
    becomes their relation: a `multipolygon` of `outer` and `inner` rings if all parts are rings, else a `collection`.
    """
    geometries = filter_linked_ways(validated)
    multipart = geometries.where("size(paths) > 1").withColumn(
        "is_area", ~col("geom").rlike(_NO_RING)
    )
    polygons = "transform(paths, path -> slice(path, 1, greatest(size(path) - 1, 0))) AS polygons"
    roles = "transform(polygons, (polygon, index) -> if(polygon = get(polygons, index - 1), 'inner', 'outer'))"
    parts = multipart.selectExpr("way_id", "is_area", polygons).selectExpr(
        "*", f"posexplode({roles}) AS (index, role)"
    )
    parts, count = rank_rows(
        parts.selectExpr(
            "way_id", "index + 1 AS part", "if(is_area, role, '') AS role"
        ),
        ["way_id", "part"],
        "rank",
    )
    parts = parts.withColumn(
        "ref",
        expr(
            f"{find_unused_id_range(validated.select('way_id'), count)}L + (rank - 1)"
        ),
    )

    members = parts.groupBy("way_id").agg(
        expr("sort_array(collect_list(struct(ref, role))) AS members")
    )
    tags = merge_tags(
        "tags", """if(is_area, '{"type":"multipolygon"}', '{"type":"collection"}')"""
    ).alias("tags")
    relations = multipart.join(members, "way_id").select(
        col("way_id").alias("id"), tags, "members"
    )

    def build_links(df: DataFrame) -> DataFrame:
        vertices = snap_vertices(
            explode_vertices(df, "way_id", "way_layer", "start_layer"), grid
        )
        return vertices.select("way_id", "part", "position", "node_id", "lon", "lat")

    single_part = geometries.where("size(paths) = 1")
    part_links = salted_join(
        build_links(multipart), parts, ["way_id", "part"]
    ).withColumn("way_id", col("ref"))
    links = stage(
        union_all(build_links(single_part), part_links).select(
            "way_id", "position", "node_id", "lon", "lat"
        )
    )
    ways = union_all(
        single_part.select("way_id", "tags"), parts.selectExpr("ref AS way_id")
    )
    return MultipartTopology(
        Topology(ways, tag_nodes(place_nodes(links), None), links), relations
    )
