"""Jobs that apply batch updates to stored tables, mostly from change feeds."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from waymesh.conversion import build
from waymesh.functions.frames import union_all
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.functions.tags import non_null_tags, tag_entries
from waymesh.functions.xml import XmlStyle
from waymesh.operators import edits
from waymesh.operators.collapsed import split_nodes
from waymesh.operators.document import render_change_document
from waymesh.operators.skew import salted_join
from waymesh.session import run_concurrently
from waymesh.sources import schemas
from waymesh.sources.change_table import ChangeTable
from waymesh.sources.dataset import STORED_NAMES, output_store, read_table
from waymesh.sources.releases import ReleaseStore
from waymesh.sources.scratch import output_folder, releasing_scratch, stage
from waymesh.sources.single_file import write_single_file
from waymesh.sources.topology_tables import DEFAULT_NAMES
from waymesh.streaming.topology import LiveTopologySink

log = logging.getLogger(__name__)


def _create_if_absent(table: ChangeTable, df: DataFrame) -> None:
    if table.last_batch is None:
        table.create(df)


@releasing_scratch()
def apply_way_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each way's latest edit into a stored copy of the raw ways (created on the first run) and return it."""
    table = ChangeTable(
        spark,
        f"{output_folder(spark, output_dir)}/ways",
        schemas.WAYS | {"last_edit_id": "BIGINT"},
        ["osm_id"],
    )
    initial_ways = (
        read_table(spark, data_dir, "input_ways")
        .distinct()
        .withColumn("last_edit_id", lit(None))
    )
    latest_edits, _ = run_concurrently(
        spark,
        lambda: stage(edits.get_latest_edits(read_table(spark, data_dir, "way_edits"))),
        lambda: _create_if_absent(table, initial_ways),
    )
    upserts = latest_edits.where(f"NOT {edits.IS_DELETE}").withColumnRenamed(
        "edit_id", "last_edit_id"
    )
    table.commit(
        table.last_batch + 1, upserts, removed=latest_edits.where(edits.IS_DELETE)
    )
    return table.read()


def retag_stored_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Merge each node's latest point edit into a stored copy of the nodes, writing unmatched edits to `missed_edits`.

    The copy is created on the first run. Returns each non-null tag in the updated table with its origin: a point
    edit or the previously stored tags.
    """
    target = output_store(spark, output_dir)
    nodes = read_table(spark, data_dir, STORED_NAMES.nodes)
    table = ChangeTable(
        spark, f"{target.folder}/nodes", schemas.TOPOLOGY_NODES, ["node_id"]
    )
    match_results, _ = run_concurrently(
        spark,
        lambda: edits.match_point_edits(
            read_table(spark, data_dir, "point_edits"), nodes, grid
        ),
        lambda: _create_if_absent(table, nodes),
    )
    updates = edits.get_latest_edits(
        match_results.where("reason IS NULL").select(
            "node_id", "tags", *edits.EDIT_ORDER
        ),
        "node_id",
    )
    _, unmatched_count = run_concurrently(
        spark,
        lambda: table.commit(
            table.last_batch + 1, edits.merge_node_tags(table.read(), updates)
        ),
        lambda: target.replace(
            "missed_edits", match_results.where("reason IS NOT NULL").distinct()
        ).count(),
    )
    log.info("%d edits hit no node", unmatched_count)
    updated_nodes = table.read().join(
        updates.select("node_id", tag_entries()["key"].alias("edited_keys")),
        "node_id",
        "left",
    )
    tags = updated_nodes.where("tags IS NOT NULL").select(
        "node_id", "edited_keys", inline(non_null_tags()).alias("tag_key", "tag_value")
    )
    return tags.selectExpr(
        "node_id",
        "tag_key",
        "tag_value",
        "if(array_contains(edited_keys, tag_key), 'point', 'stored') AS origin",
    )


def update_topology_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Write the initial topology and apply edits in incremental batches. Returns each node's change type."""
    sink = LiveTopologySink(spark, output_folder(spark, output_dir), grid)
    sink.load(
        read_table(spark, data_dir, "input_ways"),
        read_table(spark, data_dir, "input_points"),
    )
    way_edits = read_table(spark, data_dir, "way_edits")
    batch_col = edits.arrival_batch(way_edits, batches)
    for batch_index in range(batches):
        sink.apply(way_edits.where(batch_col == batch_index), batch_index + 1)

    initial_nodes = sink.nodes.read(before=1).selectExpr(
        "node_id", "lon AS first_lon", "lat AS first_lat"
    )
    change_expr = """CASE WHEN first_lon IS NULL THEN 'added' WHEN lon IS NULL THEN 'removed'
                     WHEN lon != first_lon OR lat != first_lat THEN 'moved' ELSE 'kept' END AS change"""
    tagged_expr = "CASE WHEN lon IS NOT NULL THEN tags IS NOT NULL END AS tagged"
    return initial_nodes.join(sink.nodes.read(), "node_id", "full").selectExpr(
        "node_id", change_expr, "lon", "lat", "link_count", tagged_expr
    )


@releasing_scratch()
def publish_edited_topology(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Publish the topology of the edited ways as a release and return the rows changed since the previous release.

    If no release exists, a baseline is published from the raw ways first. Keys are validated before publishing.
    """
    store = ReleaseStore(spark, output_folder(spark, output_dir))
    names = DEFAULT_NAMES
    ways, points, way_edits = (
        read_table(spark, data_dir, name)
        for name in ("input_ways", "input_points", "way_edits")
    )
    if not store.exists(names.ways):
        build(ways, points, store, names, grid, check_keys=True)
    previous_release = store.current.number
    published = build(
        edits.edited_ways(ways, way_edits), points, store, names, grid, check_keys=True
    )
    changes = (
        store.changes(name, key, since=previous_release).withColumn(
            "table_name", lit(name)
        )
        for name, _, key in names.keyed(published)
    )
    return union_all(*changes).select(
        "table_name", "way_id", "node_id", "position", "change"
    )


def osm_change_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Write the topology diff between the raw and edited ways to `changes.osc` and return the changes."""
    ways = read_table(spark, data_dir, "input_ways")
    way_edits = read_table(spark, data_dir, "way_edits")
    changes = stage(edits.compute_topology_changes(ways, way_edits, grid))
    write_single_file(
        render_change_document(changes, XmlStyle()),
        f"{output_folder(spark, output_dir)}/changes.osc",
    )
    return changes.select("kind", "id", "action")


@releasing_scratch()
def way_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `way_history` table for point-in-time lookups and return it without the payload columns."""
    history = output_store(spark, output_dir).replace(
        "way_history",
        edits.build_version_history(read_table(spark, data_dir, "way_edits")),
    )
    return history.drop("arc_uuid", "geom", "tags")


def split_collapsed_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Split nodes merged by id collisions and write the corrected node and link tables. Returns all links."""
    split = split_nodes(
        read_table(spark, data_dir, STORED_NAMES.nodes),
        read_table(spark, data_dir, STORED_NAMES.links),
        grid,
    )
    target = output_store(spark, output_dir)
    tables = zip((DEFAULT_NAMES.nodes, DEFAULT_NAMES.links), split)
    nodes, links = run_concurrently(
        spark, *(partial(target.replace, name, df) for name, df in tables)
    )
    usage = links.groupBy("node_id").count().join(nodes, "node_id", "left")
    usage = usage.selectExpr(
        "node_id", "lon AS node_lon", "lat AS node_lat", "count AS link_count"
    )
    return salted_join(links, usage, "node_id").selectExpr(
        "way_id",
        "position",
        "old_node_id AS node_id",
        "node_id != old_node_id AS detached",
        "node_id AS new_node_id",
        *usage.columns[1:],
    )
