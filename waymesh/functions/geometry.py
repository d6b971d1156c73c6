"""Parse geometries into a common representation, regardless of encoding.

A parsed geometry (`shape`) is a struct of:

- `status`: `ok`, `null`, `empty`, or `bad` if it cannot be fully parsed or has invalid coordinates;
- `kind` and `srid` of the outermost geometry;
- `vertices`: `lon`, `lat`, the index of the `part` (point, line or ring) and the vertex index (`step`)
  within that part, in input order. Empty unless the status is `ok`;
- `paths`: for each part, the member and ring indexes that locate it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BinaryType

from waymesh.functions.frames import with_computed
from waymesh.functions.geodesy import distance_sql, has_valid_coordinates_sql, place
from waymesh.functions.sql import let
from waymesh.functions.wkb import hex_bytes_sql, is_hex_wkb_sql, parse_wkb_sql
from waymesh.functions.wkt import parse_wkt_sql


def with_parsed_geometry(df: DataFrame, geom_col: str = "geom") -> DataFrame:
    """Parse a geometry column and add its fields. The column holds binary WKB, or any mix of WKT and hex WKB text.

    Parsing runs entirely in the JVM, and a malformed geometry never raises.
    """
    if isinstance(df.schema[geom_col].dataType, BinaryType):
        parsed_sql = parse_wkb_sql(geom_col)
    else:
        parsed_sql = f"if({is_hex_wkb_sql(geom_col)}, {parse_wkb_sql(hex_bytes_sql(geom_col))}, {parse_wkt_sql(geom_col)})"
    shape_sql = f"""
        CASE WHEN found.paths IS NOT NULL AND forall(found.vertices, pair -> {has_valid_coordinates_sql(place('pair.'))})
        THEN named_struct('status', if(size(found.vertices) > 0, 'ok', 'empty'),
            'kind', found.kind, 'srid', found.srid, 'paths', found.paths, 'vertices', found.vertices)
        ELSE named_struct('status', if({geom_col} IS NULL, 'null', 'bad'),
            'kind', NULL, 'srid', NULL, 'paths', array(), 'vertices', array()) END"""
    return with_computed(df, shape=expr(let("found", parsed_sql, shape_sql))).select(
        *df.columns, "shape.*"
    )


def explode_vertices(geometries_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per vertex: `keep_cols`, 1-based `position` in the geometry, `lon`, `lat`, `part`, `step`."""
    exploded_df = geometries_df.selectExpr(
        *keep_cols, "posexplode(vertices) AS (index, vertex)"
    )
    return exploded_df.selectExpr(*keep_cols, "index + 1 AS position", "vertex.*")


def vertex_path() -> Column:
    """Return the index path of an exploded vertex, outermost first. Requires the geometry's `paths` column."""
    return expr("concat(paths[part - 1], array(step))")


def explode_line_segments(geometries_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per segment of a line or ring: `keep_cols`, the start vertex's `position`, and both endpoints."""
    exploded_df = geometries_df.selectExpr(
        *keep_cols, "vertices", "posexplode(vertices) AS (position, vertex)"
    )
    return exploded_df.where("vertex.step > 1").selectExpr(
        *keep_cols,
        "position",
        "get(vertices, position - 1).lon AS from_lon",
        "get(vertices, position - 1).lat AS from_lat",
        "vertex.lon AS to_lon",
        "vertex.lat AS to_lat",
    )


def shape_length_m() -> Column:
    """Return the total length of a geometry's line segments in metres."""
    segment_length = distance_sql(place("vertices[index - 1]."), place("vertex."))
    lengths = f"transform(vertices, (vertex, index) -> if(vertex.step > 1, {segment_length}, 0D))"
    return expr(f"aggregate({lengths}, 0D, (total, metres) -> total + metres)")
