"""Point features, which add tags to the node matching their key but never create nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from waymesh.functions.frames import with_computed
from waymesh.functions.geometry import with_parsed_geometry
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.operators.skew import salted_join
from waymesh.sources.scratch import stage


def validate_points(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add `lon`, `lat`, grid cell `x` and `y` and the layer-1 node id `point_key`, or a `fault` for invalid points."""
    parsed = with_parsed_geometry(points).selectExpr(
        *points.columns,
        "if(kind = 'POINT', get(vertices, 0).lon, NULL) AS lon",
        "if(kind = 'POINT', get(vertices, 0).lat, NULL) AS lat",
        """CASE WHEN status = 'bad' THEN 'bad_geometry'
                WHEN status != 'ok' THEN 'no_geometry'
                WHEN kind != 'POINT' THEN 'not_point' END AS fault""",
    )
    with_cells = with_computed(parsed, x=grid.cell("lon"), y=grid.cell("lat"))
    return with_cells.withColumn("point_key", expr(grid.cell_id_sql("x", "y", "1")))


def valid_points(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return the points that pass validation and therefore have a key."""
    return validate_points(points, grid).where("fault IS NULL")


def tag_nodes(nodes: DataFrame, validated_points: DataFrame | None) -> DataFrame:
    """Add `tags` to each node from the point whose key matches its id, or null if there is none.

    Tags are never merged. If several points match, the tag string that sorts first is used. Null tags become `{}`.
    """
    if validated_points is None:
        return nodes.withColumn("tags", lit(None).cast("string"))
    return nodes.join(tags_by_key(validated_points), "node_id", "left")


def tags_by_key(validated_points: DataFrame) -> DataFrame:
    """Return the highest-precedence `tags` for each point key, with the key as `node_id`."""
    by_key = validated_points.where("fault IS NULL").groupBy(
        col("point_key").alias("node_id")
    )
    return by_key.agg(expr("coalesce(min(tags), '{}') AS tags"))


def explain_matches(
    points: DataFrame, links: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Report whether each distinct point's tags are applied to a node, and the reason if not."""
    deduplicated = points.groupBy("geom", "tags").agg(count("*").alias("copies"))
    validated = stage(validate_points(deduplicated, grid).drop("lon", "lat", "fault"))
    keyed = validated.where("point_key IS NOT NULL")
    linked_nodes = stage(links.select("node_id", "x", "y"))

    precedence = "named_struct('untagged', tags IS NULL, 'tags', tags, 'geom', geom)"
    point_cells = keyed.groupBy("point_key", "x", "y").agg(
        expr(f"min({precedence}) AS first_here")
    )
    point_cells = (
        point_cells.selectExpr(
            "point_key",
            "x",
            "y",
            "min(first_here) OVER (PARTITION BY point_key) AS winner",
        )
        .join(
            linked_nodes.selectExpr(
                "node_id AS point_key", "true AS is_node"
            ).distinct(),
            "point_key",
            "left",
        )
        .join(
            linked_nodes.selectExpr("x", "y", "true AS has_link").distinct(),
            ["x", "y"],
            "left",
        )
    )
    status = f"""CASE WHEN is_node THEN if(winner = {precedence}, 'applied', 'outranked')
                      WHEN has_link THEN 'other_layer' ELSE 'no_node' END AS status"""
    columns = ["geom", "tags", "copies", "point_key"]
    with_status = salted_join(keyed, point_cells, ["point_key", "x", "y"]).selectExpr(
        *columns, status
    )
    return with_status.unionByName(
        validated.where("point_key IS NULL").selectExpr(
            *columns, "'unusable' AS status"
        )
    )
