"""Transform raw way rows into links: deduplicate, decode, validate, and assign a node id to each vertex."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, struct, when, xxhash64

from waymesh.functions.frames import with_computed
from waymesh.functions.geodesy import has_valid_coordinates, place
from waymesh.functions.geometry import explode_vertices, with_parsed_geometry
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.functions.sql import ascii_lower
from waymesh.functions.tags import tag_integer_texts
from waymesh.functions.wkb import normalize_hex_wkb
from waymesh.operators.skew import hot_keys, join_many_to_many
from waymesh.sources.scratch import stage


def deduplicate_ways(ways: DataFrame) -> DataFrame:
    """Return one row per `osm_id`, renamed to `way_id`, with its number of `copies` and a `clash` flag if they differ.

    Duplicates are identical if their min equals their max. A partial aggregate holds both, so it would shuffle every
    way twice. Only hot ids are therefore aggregated map-side, and all other rows are shuffled unaggregated.
    """

    def aggregate_min_max(df: DataFrame) -> DataFrame:
        payload = struct("arc_uuid", "geom", "tags")
        return df.groupBy("way_id").agg(
            F.min(payload).alias("least"),
            F.max(payload).alias("greatest"),
            count("*").alias("copies"),
        )

    df = ways.selectExpr("osm_id AS way_id", "arc_uuid", "geom", "tags")
    if dict(df.dtypes)["geom"] == "string":
        df = df.withColumn("geom", normalize_hex_wkb("geom"))
    hot_ids = hot_keys(df.selectExpr("xxhash64(way_id) AS id"), "id")
    salted = hot_ids.with_salts(df, xxhash64("way_id"))
    aggregated = aggregate_min_max(salted.where("salts = 1").repartition("way_id"))
    aggregated = (
        aggregated.union(aggregate_min_max(salted.where("salts > 1")))
        if hot_ids
        else aggregated
    )
    return aggregated.selectExpr(
        "way_id", "least.*", "copies", "least != greatest AS clash"
    )


def with_layers(df: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add `way_layer` and `start_layer` from the tags. A non-integer tag yields null rather than the default."""
    return with_computed(
        df, layers=tag_integer_texts(way=grid.layer_key, start=grid.start_layer_key)
    ).selectExpr(
        *df.columns,
        "try_cast(coalesce(layers.way, '1') AS INT) AS way_layer",
        "try_cast(coalesce(layers.start, layers.way, '1') AS INT) AS start_layer",
    )


def decode_ways(df: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Parse `geom` and `tags` into geometry and layer columns."""
    return with_layers(with_parsed_geometry(df), grid)


def _refs_sql(grid: Grid) -> str:
    node_id = grid.node_id_sql(
        place("vertex."), "if(index = 0, start_layer, way_layer)"
    )
    return f"transform(vertices, (vertex, index) -> {node_id})"


def way_refs(grid: Grid = DEFAULT_GRID) -> Column:
    """Return the node ids of a decoded way's vertices, in order."""
    return expr(_refs_sql(grid))


def overflows(grid: Grid = DEFAULT_GRID) -> Column:
    """Check whether any node id of a decoded way exceeds 64 bits. Ids are computed only if a layer can overflow."""
    max_abs_layer = "greatest(abs(bigint(way_layer)), abs(bigint(start_layer)))"
    return expr(
        f"{max_abs_layer} > {grid.safe_layer} AND exists({_refs_sql(grid)}, id -> id IS NULL)"
    )


def row_rejection_reason(grid: Grid = DEFAULT_GRID) -> Column:
    """Return the reason a decoded row fails row-level validation, or null if it passes."""
    return (
        when(expr("status = 'bad'"), "bad_geometry")
        .when(expr("way_layer IS NULL OR start_layer IS NULL"), "bad_layer")
        .when(overflows(grid), "id_overflow")
    )


def validate_rows(df: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Decode way rows and add `fault` from row-level checks only, without checking for duplicates."""
    return with_computed(decode_ways(df, grid), fault=row_rejection_reason(grid))


def validate_ways(ways: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return one decoded row per way id of a raw table, with a `fault` column that is null for valid ways."""
    id_fault = expr(
        "CASE WHEN way_id IS NULL THEN 'no_id' WHEN clash THEN 'duplicate_id' END"
    )
    return with_computed(
        decode_ways(deduplicate_ways(ways), grid),
        fault=coalesce(id_fault, row_rejection_reason(grid)),
    )


def filter_linked_ways(validated_ways: DataFrame) -> DataFrame:
    """Keep the ways that produce links: valid rows with a UUID and vertices."""
    return validated_ways.where(
        "fault IS NULL AND arc_uuid IS NOT NULL AND status = 'ok'"
    )


def snap_vertices(vertices: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add `layer`, grid cell `x` and `y`, and `node_id` to vertices that have their way's layer columns."""
    snapped = with_computed(
        vertices,
        layer=expr("if(position = 1, start_layer, way_layer)"),
        x=grid.cell("lon"),
        y=grid.cell("lat"),
    )
    return snapped.withColumn(
        "node_id", expr(grid.cell_id_sql("x", "y", "layer"))
    ).drop("way_layer", "start_layer")


def with_lower_uuid(df: DataFrame) -> DataFrame:
    return df.withColumn("arc_uuid", expr(ascii_lower("arc_uuid")))


def way_links(
    validated_ways: DataFrame, grid: Grid = DEFAULT_GRID, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per vertex of each linked way.

    The output has `way_id`, `arc_uuid`, the `keep` columns, `position`, the unrounded `lon` and `lat`, `layer`, the
    cell `x` and `y`, and `node_id`.
    """
    ways = with_lower_uuid(filter_linked_ways(validated_ways))
    vertices = explode_vertices(
        ways, "way_id", "arc_uuid", *keep, "way_layer", "start_layer"
    )
    return snap_vertices(vertices.drop("part", "step"), grid)


def links_from_raw_ways(ways: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Validate a raw way table and return its links."""
    return way_links(validate_ways(ways, grid), grid)


def link_by_uuid(
    arc_vertices: DataFrame, ways: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Build links by joining a separate vertex table to ways on UUID.

    A vertex's position is the first index of its path. Vertices with invalid coordinates, ways with an invalid
    layer tag and pairs whose node id overflows are dropped. Both sides are deduplicated before the join.
    """
    vertices = with_lower_uuid(arc_vertices).selectExpr(
        "arc_uuid", "get(path, 0) AS position", "lon", "lat"
    )
    vertices = stage(
        vertices.where("arc_uuid IS NOT NULL AND position >= 1")
        .where(has_valid_coordinates())
        .distinct()
    )
    way_layers = with_lower_uuid(with_layers(ways, grid)).withColumnRenamed(
        "osm_id", "way_id"
    )
    way_layers = stage(
        way_layers.select("arc_uuid", "way_id", "way_layer", "start_layer")
        .dropna()
        .distinct()
    )
    links = snap_vertices(
        join_many_to_many(vertices, way_layers, "arc_uuid"), grid
    ).where("node_id IS NOT NULL")
    return links.select(
        "way_id", "arc_uuid", "position", "layer", "node_id", "lon", "lat"
    ).distinct()
