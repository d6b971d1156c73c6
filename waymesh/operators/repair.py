"""Repair the topology of raw ways so that they connect as intended.

Linked lines are extended and their duplicate segments are removed. Areas, collections and ways on layer 0 (which
collapses to a single node anyway) keep their shape and only gain a vertex at each crossing.
"""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, when

from waymesh.functions.frames import union_all, with_computed
from waymesh.functions.geodesy import FROM, HERE, TO, distance_sql
from waymesh.functions.geometry import explode_line_segments, explode_vertices
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.functions.sql import quoted
from waymesh.functions.tags import merge_tags
from waymesh.functions.wkt import line_wkt
from waymesh.operators.ordering import (
    rank_rows,
    with_window_columns,
    find_unused_id_range,
)
from waymesh.operators.proximity import nearest
from waymesh.operators.sieve import prefilter_by_keys, sparse_join
from waymesh.operators.skew import HotKeys, hot_keys, salted_join
from waymesh.operators.strokes import (
    SEGMENT_ENDPOINTS,
    find_crossings,
    prefilter_nearby_segments,
    join_nearby_segments,
)
from waymesh.operators.ways import filter_linked_ways, way_links
from waymesh.session import run_concurrently
from waymesh.sources import schemas
from waymesh.sources.scratch import stage, stage_concurrently

_LAYERS = ("way_layer", "start_layer")
_IS_LINE = "kind IN ('LINESTRING', 'MULTILINESTRING') AND way_layer != 0"
_OFFSET = "hypot(lon - from_lon, lat - from_lat) AS offset"
_REPAIR_COUNT_COLUMNS = ("extended_ends", "added_vertices", "removed_strokes")


class RepairResult(NamedTuple):
    """The repaired raw `ways`, each with its `source_id`, and the counts of `repairs` per changed way."""

    ways: DataFrame
    repairs: DataFrame


def repair(
    ways: DataFrame,
    validated_ways: DataFrame,
    snap_distance_m: float,
    grid: Grid = DEFAULT_GRID,
) -> RepairResult:
    """Snap dead ends to nearby ways, add vertices at crossings and deduplicate segments, keeping the lowest way id.

    `validated_ways` is the staged validation result for the raw text `ways`. A way that loses an interior segment
    is split into pieces; the first keeps the id and the UUID, and the others get unused ids and derived UUIDs.
    """
    lines = filter_linked_ways(validated_ways).where(_IS_LINE)
    snap_targets, crossings = run_concurrently(
        ways.sparkSession,
        lambda: stage(_find_snap_targets(validated_ways, lines, snap_distance_m, grid)),
        lambda: find_crossings(validated_ways, grid, is_staged=True),
    )
    unpivot_segments = (
        "stack(2, way_a, position_a, way_b, position_b) AS (way_id, position)"
    )
    crossing_points = stage(crossings.selectExpr(unpivot_segments, *HERE))
    vertices, noded = stage_concurrently(
        _repaired_vertices(lines, snap_targets, crossing_points),
        _noded_shapes(
            filter_linked_ways(validated_ways).where(f"NOT ({_IS_LINE})"),
            crossing_points,
        ),
    )
    hot_ways = hot_keys(vertices, "way_id")
    segments = _flag_duplicate_segments(vertices, hot_ways, grid)
    repairs = (
        segments.where("origin != 'drawn' OR is_double")
        .groupBy("way_id")
        .agg(
            expr("int(count_if(origin = 'extension')) AS extended_ends"),
            expr("int(count_if(origin = 'insertion')) AS added_vertices"),
            expr("int(count_if(is_double)) AS removed_strokes"),
        )
    )
    repairs = union_all(repairs, noded.select("way_id", "added_vertices")).fillna(0)
    repairs = stage(
        repairs.where(" OR ".join(f"{name} > 0" for name in _REPAIR_COUNT_COLUMNS))
    )

    unchanged = sparse_join(
        ways, repairs.selectExpr("way_id AS osm_id"), "osm_id", how="left_anti"
    )
    unsplit = unchanged.unionByName(
        noded.withColumnRenamed("way_id", "osm_id").select(*schemas.WAYS)
    )
    rebuilt = _rebuild_ways(
        segments, repairs.select("way_id"), validated_ways, hot_ways, grid
    )
    return RepairResult(
        unsplit.withColumn("source_id", col("osm_id")).unionByName(rebuilt), repairs
    )


def _noded_shapes(shapes: DataFrame, crossing_points: DataFrame) -> DataFrame:
    """Insert crossings into each crossed shape's WKT and count them, copying Z and M from the previous vertex."""
    shapes = prefilter_by_keys(shapes, crossing_points.select("way_id"))
    points = salted_join(
        crossing_points.distinct(),
        explode_line_segments(shapes, "way_id"),
        ["way_id", "position"],
    )
    inserts_by_segment = points.groupBy("way_id", "position").agg(
        expr(f"sort_array(collect_list(struct({_OFFSET}, lon, lat))) AS points")
    )
    inserts_by_way = inserts_by_segment.groupBy("way_id").agg(
        expr("map_from_entries(collect_list(struct(position, points))) AS inserts"),
        expr("int(sum(size(points))) AS added_vertices"),
    )
    vertex_pattern = quoted(r"(?<=[(,])\s*+[-+.\d][^,()]*+")
    new_vertex_wkt = r"concat(', ', point.lon, ' ', point.lat, regexp_replace(old, r'^\s*\S+\s+\S+', ''))"
    expanded_vertices = f"""transform(regexp_extract_all(geom, {vertex_pattern}, 0),
        (old, index) -> concat_ws('', old, transform(try_element_at(inserts, index + 1), point -> {new_vertex_wkt})))"""
    geom = f"concat_ws('', zip_with(split(geom, {vertex_pattern}), {expanded_vertices}, (between, own) -> concat_ws('', between, own)))"
    return shapes.join(inserts_by_way, "way_id").selectExpr(
        "way_id", "arc_uuid", f"{geom} AS geom", "tags", "added_vertices"
    )


def _find_snap_targets(
    validated_ways: DataFrame, lines: DataFrame, snap_distance_m: float, grid: Grid
) -> DataFrame:
    """Match dead ends to the nearest segment of another way and return that segment with the point to snap to.

    A segment endpoint within the snap distance is preferred; `is_new` marks targets that need a new vertex.
    """
    link_counts = (
        way_links(validated_ways, grid)
        .groupBy("node_id")
        .agg(count("*").alias("links"), F.max("way_id").alias("way_id"))
    )
    endpoints = lines.where("size(vertices) > 1").selectExpr(
        "way_id",
        """stack(2, true, start_layer, vertices[0].lon, vertices[0].lat,
            false, way_layer, element_at(vertices, -1).lon, element_at(vertices, -1).lat)
            AS (at_start, layer, lon, lat)""",
    )
    dead_ends = endpoints.withColumn("node_id", grid.node_id(HERE, "layer")).join(
        link_counts.where("links = 1"), ["node_id", "way_id"], "left_semi"
    )
    dead_ends = stage(dead_ends)
    segments = prefilter_nearby_segments(
        dead_ends, explode_line_segments(lines, "way_id", "way_layer"), snap_distance_m
    )
    segments = segments.groupBy("way_layer", *SEGMENT_ENDPOINTS)
    segments = stage(
        segments.agg(
            F.min("way_id").alias("lowest_way"), F.max("way_id").alias("highest_way")
        )
    )

    candidates = join_nearby_segments(dead_ends, segments, snap_distance_m).where(
        "layer = way_layer AND way_id NOT IN (lowest_way, highest_way)"
    )
    nearest_segments = nearest(
        candidates,
        ["way_id", "at_start"],
        "distance_m",
        ["lowest_way", *SEGMENT_ENDPOINTS, "way_layer", "along", *HERE],
    )
    start_distance = distance_sql(HERE, FROM)
    end_distance = distance_sql(HERE, TO)
    is_new = f"least({start_distance}, {end_distance}) > {snap_distance_m} AND along > 0 AND along < 1"
    target_coords = (
        f"CASE WHEN {is_new} THEN from_{axis} + along * (to_{axis} - from_{axis})"
        f" WHEN {start_distance} <= {end_distance} THEN from_{axis} ELSE to_{axis} END AS {axis}"
        for axis in HERE
    )
    return nearest_segments.selectExpr(
        "way_id",
        "at_start",
        "way_layer",
        *SEGMENT_ENDPOINTS,
        *target_coords,
        f"{is_new} AS is_new",
    )


def _repaired_vertices(
    lines: DataFrame, snap_targets: DataFrame, crossing_points: DataFrame
) -> DataFrame:
    """Return the original and new vertices of all lines, sortable by `position` and then `offset` along the segment.

    A new vertex is inserted into every segment with the same endpoints, so that duplicate segments stay identical.
    """
    segment_key = (
        "sort_array(array(array(from_lon, from_lat), array(to_lon, to_lat))) AS stroke"
    )
    segments = explode_line_segments(lines, "way_id", "way_layer").selectExpr(
        "*", segment_key
    )
    new_snap_points = snap_targets.where("is_new").selectExpr(
        "way_layer", segment_key, *HERE
    )
    inserted = union_all(
        sparse_join(segments, new_snap_points, ["way_layer", "stroke"]),
        sparse_join(segments, crossing_points, ["way_id", "position"], HotKeys()),
    )
    added = union_all(
        inserted.selectExpr(
            "way_id", "position", _OFFSET, *HERE, "'insertion' AS origin"
        ).distinct(),
        snap_targets.selectExpr(
            "way_id",
            f"if(at_start, 0, {2**31 - 1}) AS position",
            *HERE,
            "'extension' AS origin",
        ),
    )
    original = explode_vertices(lines, "way_id", *_LAYERS)
    original = original.selectExpr(
        "way_id",
        *_LAYERS,
        "position",
        *HERE,
        "'drawn' AS origin",
        "step = 1 AND part > 1 AS starts_part",
    )
    added_with_layers = salted_join(
        added,
        lines.select("way_id", *_LAYERS),
        "way_id",
        hot_keys(crossing_points, "way_id"),
    )
    return union_all(original, added_with_layers)


def _flag_duplicate_segments(
    vertices: DataFrame, hot_ways: HotKeys, grid: Grid
) -> DataFrame:
    """Number each way's vertices and set `is_double` where the incoming segment duplicates an earlier one."""
    order_by = ["position", "offset", *HERE]
    has_hot_ways = bool(hot_ways)
    lag_columns = {"from_lon": "lon", "from_lat": "lat"}
    numbered = with_window_columns(
        vertices,
        "way_id",
        order_by,
        split=has_hot_ways,
        running={"number": "1"},
        previous=lag_columns,
    )
    endpoint_ids = array(
        grid.node_id(FROM, "if(number = 2, start_layer, way_layer)"),
        grid.node_id(HERE, "way_layer"),
    )
    edge_key = "CASE WHEN starts_part IS NOT TRUE AND ends[0] != ends[1] THEN sort_array(ends) END AS edge"
    segments = stage(
        with_computed(numbered, ends=endpoint_ids).selectExpr(
            "way_id", "number", *HERE, "origin", "starts_part", edge_key
        )
    )

    edge_counts = (
        segments.where("edge IS NOT NULL")
        .groupBy("edge")
        .agg(
            expr("min(struct(way_id, number)) AS keeper"), count("*").alias("drawings")
        )
    )
    joined = sparse_join(
        segments, stage(edge_counts.where("drawings > 1")), "edge", how="left"
    )
    is_duplicate = "coalesce(keeper != struct(way_id, number), false) AS is_double"
    return joined.selectExpr(
        "way_id",
        "number",
        *HERE,
        "origin",
        "starts_part",
        "edge IS NOT NULL AS moves",
        is_duplicate,
    )


def _rebuild_ways(
    segments: DataFrame,
    changed_ids: DataFrame,
    validated_ways: DataFrame,
    hot_ways: HotKeys,
    grid: Grid,
) -> DataFrame:
    """Rebuild the changed ways as one raw row per contiguous piece that still connects two nodes."""
    starts_piece = "int(is_double OR starts_part IS TRUE)"
    segments = sparse_join(segments, changed_ids, "way_id", hot_ways, "left_semi")
    numbered = with_window_columns(
        segments,
        "way_id",
        ["number"],
        split=bool(hot_ways),
        running={"piece": starts_piece},
    )
    pieces = numbered.groupBy("way_id", "piece").agg(
        expr("sort_array(collect_list(struct(number, lon, lat))) AS line"),
        expr("any(moves AND NOT is_double) AS is_needed"),
    )
    pieces = pieces.where("is_needed").selectExpr(
        "*", "piece = min(piece) OVER (PARTITION BY way_id) AS is_first"
    )
    without_start_layer = merge_tags(
        "tags", quoted(json.dumps({grid.start_layer_key: None}))
    )
    has_stale_start_layer = expr("line[0].number > 1 AND start_layer != way_layer")
    tags = when(has_stale_start_layer, without_start_layer).otherwise(col("tags"))
    rebuilt = pieces.join(
        prefilter_by_keys(validated_ways, changed_ids).select(
            "way_id", "arc_uuid", "tags", *_LAYERS
        ),
        "way_id",
    )
    rebuilt = stage(
        rebuilt.select(
            "way_id",
            "piece",
            "is_first",
            "arc_uuid",
            line_wkt("line").alias("geom"),
            tags.alias("tags"),
        )
    )

    extra_pieces, extra_count = rank_rows(
        rebuilt.where("NOT is_first"), ["way_id", "piece"], "rank"
    )
    digest = "md5(concat_ws('/', arc_uuid, way_id, piece))"
    derived_uuid = f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(...).(...)(.+)', '$1-$2-3$3-8$4-$5')"
    first_id = find_unused_id_range(validated_ways.select("way_id"), extra_count)
    pieces_with_ids = union_all(
        rebuilt.where("is_first").withColumn("osm_id", col("way_id")),
        extra_pieces.withColumns(
            {
                "osm_id": expr(f"{first_id}L + (rank - 1)"),
                "arc_uuid": expr(derived_uuid),
            }
        ),
    )
    return pieces_with_ids.selectExpr(*schemas.WAYS, "way_id AS source_id")
