"""Split node ids that incorrectly merge distinct locations into separate nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from waymesh.functions.frames import union_all
from waymesh.functions.geodesy import has_valid_coordinates
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.operators.ordering import rank_rows, find_unused_id_range
from waymesh.operators.skew import hot_keys, salted_join
from waymesh.operators.topology import LINK_PRECEDENCE
from waymesh.sources.scratch import stage


def split_nodes(
    nodes: DataFrame, links: DataFrame, grid: Grid = DEFAULT_GRID
) -> tuple[DataFrame, DataFrame]:
    """Split collapsed nodes and return all nodes and links. Links keep their previous node id as `old_node_id`.

    A node id is collapsed if its links' vertices span multiple grid cells. Each of those cells, except the one
    containing the stored node, gets an untagged node with an unused id, located at its first link by
    `LINK_PRECEDENCE`. Links without valid coordinates are not reassigned, so the split is idempotent.
    """
    cell = when(
        has_valid_coordinates(),
        struct(grid.cell("lon").alias("x"), grid.cell("lat").alias("y")),
    )
    hot_node_ids = hot_keys(links, "node_id")
    links_with_cell = links.withColumn("cell", cell)
    by_node_cell = links_with_cell.where(has_valid_coordinates()).groupBy(
        "node_id", "cell"
    )
    node_cells = stage(by_node_cell.agg(expr(f"min({LINK_PRECEDENCE}) AS first_link")))
    collapsed = node_cells.groupBy("node_id").count().where("count > 1")
    stored_cells = collapsed.join(
        nodes.select("node_id", cell.alias("home")), "node_id", "left"
    ).select("node_id", "home")
    mismatched_cells = stage(
        salted_join(node_cells, stored_cells, "node_id", hot_node_ids).where(
            "NOT cell <=> home"
        )
    )

    ranked, new_node_count = rank_rows(mismatched_cells, ["node_id", "cell"], "rank")
    first_id = find_unused_id_range(
        nodes.select("node_id").union(
            links.selectExpr("explode(array(node_id, way_id))")
        ),
        new_node_count,
    )
    new_nodes = ranked.withColumn("new_id", expr(f"{first_id}L + (rank - 1)"))
    links_with_new_id = salted_join(
        links_with_cell,
        new_nodes.select("node_id", "cell", "new_id"),
        ["node_id", "cell"],
        hot_node_ids,
        "left",
    )
    remapped_links = links_with_new_id.withColumns(
        {"old_node_id": col("node_id"), "node_id": coalesce("new_id", "node_id")}
    )
    return (
        union_all(
            nodes,
            new_nodes.selectExpr(
                "new_id AS node_id", "first_link.lon", "first_link.lat"
            ),
        ),
        remapped_links.select(*links.columns, "old_node_id"),
    )
