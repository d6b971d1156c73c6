"""Preflight checks for ways that a conversion would reject, merge incorrectly or leave disconnected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, size

from waymesh.functions.frames import union_all, with_computed
from waymesh.functions.grid import Grid
from waymesh.operators.skew import salted_join
from waymesh.operators.validation import rejected_ways
from waymesh.operators.ways import (
    validate_ways,
    filter_linked_ways,
    way_links,
    way_refs,
)
from waymesh.sources.scratch import stage


def findings(ways: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per `osm_id` and `finding`, with the count `n` of affected rows or links.

    - a rejection reason, counting the id's distinct rows; `unlinked` for a valid way that would get no links;
    - `collision`: links whose node id is also used by another cell or layer;
    - `collapsed`: links with the same node as the previous link;
    - `layer_gap`: endpoints that share their node with no other way, although one passes through their cell;
    - `isolated`: all links of a way that shares no node.
    """
    validated = stage(validate_ways(ways, grid).drop("geom", "tags", "paths"))
    links = way_links(
        validated.withColumn("size", size("vertices")), grid, keep=("size",)
    )
    links = stage(
        links.selectExpr(
            "way_id", "node_id", "x", "y", "layer", "position IN (1, size) AS is_end"
        )
    )
    has_multiple_ways = "min(way_id) != max(way_id)"
    nodes = links.groupBy("node_id").agg(
        expr(f"{has_multiple_ways} AS is_shared"),
        expr(
            "min(x) != max(x) OR min(y) != max(y) OR min(layer) != max(layer) AS collides"
        ),
    )
    shared_cells = (
        links.groupBy("x", "y")
        .agg(expr(f"{has_multiple_ways} AS is_passed"))
        .where("is_passed")
    )
    flagged_links = stage(salted_join(links, nodes, "node_id"))
    per_way = (
        salted_join(flagged_links, shared_cells, ["x", "y"], how="left")
        .groupBy("way_id")
        .agg(
            expr("count_if(collides) AS collision"),
            expr("count_if(is_end AND is_passed AND NOT is_shared) AS layer_gap"),
            expr("if(any(is_shared), 0, count(*)) AS isolated"),
        )
    )
    repeat_count = (
        "bigint(size(filter(refs, (id, index) -> id = get(refs, index - 1)))) AS n"
    )
    rejected = rejected_ways(ways, validated).selectExpr(
        "osm_id AS way_id", "reason AS finding"
    )
    all_findings = union_all(
        per_way.unpivot("way_id", None, "finding", "n"),
        with_computed(filter_linked_ways(validated), refs=way_refs(grid)).selectExpr(
            "way_id", "'collapsed' AS finding", repeat_count
        ),
        validated.where(
            "fault IS NULL AND (arc_uuid IS NULL OR status != 'ok')"
        ).selectExpr("way_id", "'unlinked' AS finding", "1L AS n"),
        rejected.groupBy("way_id", "finding").agg(count("*").alias("n")),
    )
    return all_findings.where("n > 0").withColumnRenamed("way_id", "osm_id")
