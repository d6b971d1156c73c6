"""Process edit feeds. Edits are ordered by (`edited_at`, `edit_id`), regardless of arrival time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, percentile_approx, struct, unix_micros

from waymesh.functions.frames import union_all
from waymesh.functions.geometry import with_parsed_geometry
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.functions.tags import exported_tags, merge_tags, non_null_tags
from waymesh.operators.ordering import latest_per_key, with_window_columns
from waymesh.operators.points import validate_points
from waymesh.operators.sieve import sparse_join
from waymesh.operators.skew import hot_keys, salted_join
from waymesh.operators.topology import LINK_PRECEDENCE
from waymesh.operators.ways import (
    validate_rows,
    validate_ways,
    filter_linked_ways,
    way_links,
    way_refs,
)
from waymesh.sources.scratch import Stage, stage

EDIT_ORDER = ["edited_at", "edit_id"]
IS_DELETE = "op = 'delete'"


def get_latest_edits(edits: DataFrame, key: str = "osm_id") -> DataFrame:
    """Return the latest edit for each key."""
    return latest_per_key(edits, [key], EDIT_ORDER)


def edited_ways(ways: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each way's latest edit to the raw ways, replacing or deleting all rows with its id."""
    latest_edits = stage(get_latest_edits(edits))
    unedited_ways = sparse_join(
        ways, latest_edits.select("osm_id"), "osm_id", how="left_anti"
    )
    return unedited_ways.unionByName(
        latest_edits.where(f"NOT {IS_DELETE}").select(ways.columns)
    )


def arrival_batch(edits: DataFrame, num_batches: int) -> Column:
    """Return a zero-based index that splits a stored feed into contiguous batches of similar size by `received_at`."""
    quantiles = [index / num_batches for index in range(num_batches)]
    boundaries = (
        edits.agg(percentile_approx(unix_micros("received_at"), quantiles)).first()[0]
        or []
    )
    return expr(
        " + ".join(
            [
                "0",
                *(
                    f"int(unix_micros(received_at) > {boundary})"
                    for boundary in boundaries[1:]
                ),
            ]
        )
    )


def validate_edits(edits: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Validate each non-delete edit independently, copying `osm_id` to `way_id`."""
    return validate_rows(
        edits.where(f"NOT {IS_DELETE}").withColumn("way_id", col("osm_id")), grid
    )


def build_version_history(edits: DataFrame) -> DataFrame:
    """Return one way version per distinct edit, with its validity interval and change flags."""
    parsed_edits = with_parsed_geometry(edits.dropDuplicates(["edit_id"])).withColumn(
        "tag_set", non_null_tags()
    )
    content = (
        "named_struct('lons', vertices.lon, 'lats', vertices.lat, 'tags', tag_set)"
    )
    versions = parsed_edits.selectExpr(
        "osm_id",
        *EDIT_ORDER,
        "arc_uuid",
        "geom",
        "tags",
        f"if({IS_DELETE}, NULL, {content}) AS content",
    )
    windowed = with_window_columns(
        versions,
        "osm_id",
        EDIT_ORDER,
        split=bool(hot_keys(edits, "osm_id")),
        running={"version": "1"},
        previous={"earlier": "content"},
        following={"valid_to": "edited_at"},
    )
    return windowed.selectExpr(
        "osm_id",
        "int(version)",
        "edit_id",
        "edited_at AS valid_from",
        "valid_to",
        "content IS NULL AS deleted",
        "content.lons != earlier.lons OR content.lats != earlier.lats AS geom_changed",
        "content.tags != earlier.tags AS tags_changed",
        "arc_uuid",
        "geom",
        "tags",
    )


def match_point_edits(
    edits: DataFrame,
    nodes: DataFrame,
    grid: Grid = DEFAULT_GRID,
    materialize: Stage = stage,
) -> DataFrame:
    """Return point edits with their point key as `node_id`, and a `reason` if they match no stored node."""
    validated_edits = materialize(
        validate_points(edits, grid).selectExpr(
            *edits.columns, "point_key AS node_id", "fault"
        )
    )
    matched_nodes = nodes.join(
        validated_edits.select("node_id").distinct(), "node_id", "left_semi"
    ).selectExpr("node_id", "true AS is_stored")
    reason = "coalesce(fault, if(is_stored, NULL, 'no_node')) AS reason"
    return materialize(
        salted_join(validated_edits, matched_nodes, "node_id", how="left").selectExpr(
            *edits.columns, "node_id", reason
        )
    )


def merge_node_tags(nodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the `tags` from `updates` into the matching nodes and return only those nodes."""
    joined = nodes.join(updates.selectExpr("node_id", "tags AS new_tags"), "node_id")
    return joined.withColumn("tags", merge_tags("tags", "new_tags")).select(
        *nodes.columns
    )


def compute_topology_changes(
    ways: DataFrame, edits: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Return the `kind`, `id`, `action` and content of each converted element that the edits change.

    Rows contain the new content, or the previous content for deletions. Unedited ways are decoded once and
    used in both the before and after states. Only nodes of edited ways are assigned coordinates.
    """
    latest_edits = stage(get_latest_edits(edits))
    existing_ways = validate_ways(ways, grid).join(
        latest_edits.selectExpr("osm_id AS way_id", "true AS edited"), "way_id", "left"
    )
    columns = [
        "way_id",
        "arc_uuid",
        "status",
        "fault",
        "vertices",
        "way_layer",
        "start_layer",
    ]
    way_versions = union_all(
        filter_linked_ways(existing_ways).selectExpr(
            *columns,
            "if(edited, tags, NULL) AS tags",
            "true AS before",
            "edited IS NULL AS after",
        ),
        filter_linked_ways(validate_edits(latest_edits, grid)).selectExpr(
            *columns, "tags", "false AS before", "true AS after"
        ),
    )
    way_versions = stage(way_versions)
    edited_versions = way_versions.where("before != after")

    states = ("before", "after")
    affected_node_ids = way_links(edited_versions, grid).select("node_id").distinct()
    node_states = way_links(way_versions, grid, keep=states).groupBy("node_id")
    node_states = node_states.agg(
        *(
            expr(f"min(if({state}, {LINK_PRECEDENCE}, NULL)) AS {state}")
            for state in states
        )
    )
    changed_nodes = node_states.join(affected_node_ids, "node_id").where(
        "NOT (before.lon <=> after.lon AND before.lat <=> after.lat)"
    )

    content = struct(
        way_refs(grid).alias("refs"), exported_tags().alias("exported"), "tags"
    ).alias("content")
    way_states = edited_versions.select("way_id", *states, content).groupBy("way_id")
    way_states = way_states.agg(
        *(expr(f"max(if({state}, content, NULL)) AS {state}") for state in states)
    )
    changed_ways = way_states.where(
        "NOT (before.refs <=> after.refs AND before.exported <=> after.exported)"
    )

    action = "CASE WHEN before IS NULL THEN 'create' WHEN after IS NULL THEN 'delete' ELSE 'modify' END AS action"
    latest_state = "coalesce(after, before)"
    return union_all(
        changed_nodes.selectExpr(
            "'node' AS kind",
            "node_id AS id",
            action,
            f"{latest_state}.lon AS lon",
            f"{latest_state}.lat AS lat",
        ),
        changed_ways.selectExpr(
            "'way' AS kind",
            "way_id AS id",
            action,
            f"{latest_state}.refs AS refs",
            f"{latest_state}.tags AS tags",
        ),
    )
