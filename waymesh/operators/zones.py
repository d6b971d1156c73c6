"""Point-in-polygon spatial joins, treating longitude and latitude as planar coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, expr, lit

from waymesh.functions.frames import with_computed
from waymesh.functions.geodesy import FROM, HERE, TO, CoordinateColumns, distance_m
from waymesh.functions.geometry import (
    explode_line_segments,
    explode_vertices,
    with_parsed_geometry,
)
from waymesh.functions.tags import tag_text
from waymesh.operators.skew import salted_join, repartition_if_small
from waymesh.sources.scratch import stage

_BAND_DEGREES = 0.03125
_COLUMN_DEGREES = 2.0
_EPSILON_DEGREES = 1e-9


def _band(lat: str) -> str:
    return f"floor({lat} / {_BAND_DEGREES}D)"


def _column(lon: str) -> str:
    return f"floor({lon} / {_COLUMN_DEGREES}D)"


def _sides_by_band(zones: DataFrame) -> DataFrame:
    """Return one row per ring edge and latitude band it intersects, closing any open rings.

    `west` and `east` are the edge's longitude bounds within the band.
    """
    polygons = with_parsed_geometry(zones.repartition("zone_id")).where(
        "kind IN ('POLYGON', 'MULTIPOLYGON')"
    )
    vertices = explode_vertices(
        polygons, "zone_id", "kind", "paths", "vertices"
    ).selectExpr(
        "zone_id",
        "if(kind = 'POLYGON', 1, paths[part - 1][0]) AS polygon",
        "element_at(paths[part - 1], -1) AS ring",
        "lon AS x1",
        "lat AS y1",
        "get(vertices, if(get(vertices, position).part <=> part, position, position - step)) AS next",
    )
    band_expr = f"explode(sequence({_band('y1')}, {_band('next.lat')})) AS band"
    edges = vertices.selectExpr("*", "next.lon AS x2", "next.lat AS y2", band_expr)
    fractions = (
        f"coalesce(try_divide((band + {end}) * {_BAND_DEGREES}D - y1, y2 - y1), {end})"
        for end in (0, 1)
    )
    clipped_lons = ", ".join(
        f"x1 + (x2 - x1) * least(greatest({fraction}, 0), 1)" for fraction in fractions
    )
    return edges.selectExpr(
        "zone_id",
        "polygon",
        "ring",
        "band",
        "struct(x1, y1, x2, y2) AS side",
        f"least({clipped_lons}) - {_EPSILON_DEGREES}D AS west",
        f"greatest({clipped_lons}) + {_EPSILON_DEGREES}D AS east",
    )


def _zone_strips(zones: DataFrame) -> DataFrame:
    """Split each zone into narrow latitude bands, each holding the ring edges that intersect it.

    Horizontal ray casting only needs those edges, regardless of the zone's vertex count. Longitude ranges
    with no edges are tested once; covered ranges are stored in `solid` and need no per-point test.
    """
    preceding_window = "PARTITION BY zone_id, band ORDER BY west ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    edges = _sides_by_band(zones).selectExpr(
        "*", f"max(east) OVER ({preceding_window}) AS reached"
    )
    edges = edges.selectExpr(
        "*",
        "if(reached < west, array(named_struct('west', reached, 'east', west)), NULL) AS gaps",
    )
    extent = (
        F.min("west").alias("west"),
        F.max("east").alias("east"),
        expr("flatten(collect_list(gaps)) AS gaps"),
    )
    rings = edges.groupBy("zone_id", "band", "polygon", "ring").agg(
        collect_list("side").alias("sides"), *extent
    )
    polygons = rings.groupBy("zone_id", "band", "polygon").agg(
        expr("collect_list(struct(ring, sides)) AS rings"), *extent
    )
    strips = polygons.groupBy("zone_id", "band").agg(
        collect_list("rings").alias("polygons"), *extent
    )
    gap_center = CoordinateColumns(
        "((gap.west + gap.east) / 2)", f"((band + 0.5D) * {_BAND_DEGREES}D)"
    )
    strips = strips.withColumn(
        "solid", expr(f"filter(gaps, gap -> {_covers_sql(gap_center)})")
    ).drop("gaps")
    return strips.selectExpr(
        "*", f"explode(sequence({_column('west')}, {_column('east')})) AS band_column"
    )


def _covers_sql(coords: CoordinateColumns) -> str:
    """Build a SQL predicate that uses ray casting to test whether any polygon covers the point.

    A point is covered if it is inside or on the exterior ring and not strictly inside a hole.
    The state for each ring is 0 (outside), 1 (inside) or 2 (on the boundary).
    """
    x, y = coords
    cross_product = f"((s.x2 - s.x1) * ({y} - s.y1) - (s.y2 - s.y1) * ({x} - s.x1))"
    ring_state = f"""aggregate(outline.sides, 0, (state, s) -> CASE
        WHEN state = 2 OR {y} < least(s.y1, s.y2) OR {y} > greatest(s.y1, s.y2) OR {x} > greatest(s.x1, s.x2) THEN state
        WHEN {cross_product} = 0 AND {x} >= least(s.x1, s.x2) THEN 2
        WHEN (s.y1 > {y}) != (s.y2 > {y}) AND ({cross_product} > 0) = (s.y2 > s.y1) THEN 1 - state
        ELSE state END)"""
    return f"""exists(polygons, rings -> array_contains(rings.ring, 1)
        AND forall(rings, outline -> {ring_state} != if(outline.ring = 1, 0, 1)))"""


def covering_zones(
    points: DataFrame, zones: DataFrame, coords: CoordinateColumns = HERE
) -> DataFrame:
    """Return one row per point and covering `zone_id`, including boundaries and excluding holes.

    The strips are staged so that Spark knows their size: it broadcasts them if they are small, and
    otherwise shuffles by band, with skewed bands salted.
    """
    keyed_points = points.selectExpr(
        "*", f"{_band(coords.lat)} AS band", f"{_column(coords.lon)} AS band_column"
    )
    candidates = salted_join(
        keyed_points, stage(_zone_strips(zones)), ["band", "band_column"]
    )
    in_solid = (
        f"exists(solid, gap -> {coords.lon} > gap.west AND {coords.lon} < gap.east)"
    )
    covered = candidates.where(
        f"{coords.lon} >= west AND {coords.lon} <= east AND ({in_solid} OR {_covers_sql(coords)})"
    )
    return covered.select("zone_id", *points.columns)


def length_by_zone_and_class(ways: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate raw geometry length by zone and road class.

    Each segment's full length is attributed to the zones that cover its start point.
    """
    classified = with_computed(
        with_parsed_geometry(repartition_if_small(ways)),
        highway=coalesce(tag_text("highway"), lit("")),
    )
    segments = covering_zones(
        explode_line_segments(classified, "way_id", "highway"), zones, FROM
    )
    per_way = segments.groupBy("zone_id", "highway", "way_id").agg(
        F.sum(distance_m(FROM, TO)).alias("length_m")
    )
    per_class = per_way.groupBy("zone_id", "highway").agg(
        count("*").alias("way_count"), F.sum("length_m").alias("length_m")
    )
    return per_class.selectExpr(
        "*", "try_divide(length_m, sum(length_m) OVER (PARTITION BY zone_id)) AS share"
    )
