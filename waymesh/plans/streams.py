"""Jobs that replay a stored feed as a stream and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.sources.dataset import STORED_NAMES, read_table
from waymesh.sources.scratch import output_folder
from waymesh.streaming.follower import replay
from waymesh.streaming.monitoring import ActivityMonitor, ChangesetSink, ConflictSink
from waymesh.streaming.topology import EditLinkSink, LiveTopologySink, NodeTagSink


def stream_edit_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Append the links of each valid way edit exactly once, and return them."""
    sink = EditLinkSink(spark, output_folder(spark, output_dir), grid=grid)
    replay(read_table(spark, data_dir, "way_edits"), sink)
    return sink.links.read()


def stream_live_topology(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Apply way edits to an initially empty topology and return its nodes."""
    sink = LiveTopologySink(spark, output_folder(spark, output_dir), grid=grid)
    replay(read_table(spark, data_dir, "way_edits"), sink)
    return sink.nodes.read().drop("tags")


def stream_node_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Return the non-null tags of each node matched by a point edit, with the edit that set each value."""
    sink = NodeTagSink(
        spark,
        output_folder(spark, output_dir),
        read_table(spark, data_dir, STORED_NAMES.nodes),
        grid,
    )
    replay(read_table(spark, data_dir, "point_edits"), sink)
    return sink.tags.read().where("tag_value IS NOT NULL").drop("edited_at")


def stream_edit_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Aggregate the volume, lateness and validation errors of way edits per hour and map tile."""
    sink = ActivityMonitor(spark, output_folder(spark, output_dir), grid=grid)
    replay(read_table(spark, data_dir, "way_edits"), sink)
    return sink.activity.read()


def stream_changesets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each editor's edits into changesets with bounding boxes."""
    sink = ChangesetSink(spark, output_folder(spark, output_dir))
    replay(read_table(spark, data_dir, "way_edits"), sink)
    return sink.changesets.read()


def stream_edit_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find pairs of edits made to the same way by different editors within ten minutes."""
    sink = ConflictSink(spark, output_folder(spark, output_dir))
    replay(read_table(spark, data_dir, "way_edits"), sink)
    return sink.conflicts.read()
