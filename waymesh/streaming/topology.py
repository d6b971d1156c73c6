"""Streaming sinks that incrementally update topology tables from edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, pmod, struct

from waymesh.functions.frames import union_all
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.functions.tags import tag_entries
from waymesh.operators.edits import (
    EDIT_ORDER,
    IS_DELETE,
    match_point_edits,
    validate_edits,
    get_latest_edits,
)
from waymesh.operators.ordering import latest_per_key
from waymesh.operators.points import validate_points, valid_points, tags_by_key
from waymesh.operators.skew import hot_keys
from waymesh.operators.topology import (
    LINK_PRECEDENCE,
    place_nodes,
    valid_ways,
    node_visits_from_ways,
)
from waymesh.operators.validation import rejected_ways
from waymesh.operators.ways import validate_ways, way_links
from waymesh.session import run_concurrently
from waymesh.sources import schemas
from waymesh.sources.scratch import Stage, temporary_stages
from waymesh.sources.topology_tables import Topology
from waymesh.streaming.follower import EditStreamConsumer

_EDIT_ORDER_SCHEMA = {name: schemas.WAY_EDITS[name] for name in EDIT_ORDER}
_REASON_SCHEMA = {"reason": "STRING"}
_USAGE_SCHEMA = {"link_count": "BIGINT", "way_count": "BIGINT"}
_FIRST_LINK_SCHEMA = {
    "way_id": "BIGINT",
    "position": "INT",
    "lon": "DOUBLE",
    "lat": "DOUBLE",
}
_BUCKET_KEY_SCHEMA = {"node_id": "BIGINT", "share": "INT"}
_BUCKETS_PER_NODE = 1 << 16


def _get_rejected_edits(validated_edits: DataFrame) -> DataFrame:
    return validated_edits.where("fault IS NOT NULL").withColumnRenamed(
        "fault", "reason"
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    """Add a `share` column with the hash bucket of `way_id`, which splits each node's ways into buckets."""
    return df.withColumn("share", pmod(F.hash("way_id"), _BUCKETS_PER_NODE))


def _aggregate_bucket_totals(visits: DataFrame) -> DataFrame:
    totals = visits.groupBy(*_BUCKET_KEY_SCHEMA).agg(
        expr(f"min({LINK_PRECEDENCE}) AS first"),
        F.sum("visits").alias("link_count"),
        count("*").alias("way_count"),
    )
    return totals.select(*_BUCKET_KEY_SCHEMA, "first.*", *_USAGE_SCHEMA)


def _preaggregate_hot_nodes(visits: DataFrame) -> DataFrame:
    """Return partial bucket totals, aggregating only hot nodes, where the reduction is worth a shuffle."""
    visits_with_salts = hot_keys(visits, "node_id").with_salts(visits, col("node_id"))
    unskewed_visits = visits_with_salts.where("salts = 1").selectExpr(
        *_BUCKET_KEY_SCHEMA,
        *_FIRST_LINK_SCHEMA,
        "visits AS link_count",
        "1L AS way_count",
    )
    return unskewed_visits.unionByName(
        _aggregate_bucket_totals(visits_with_salts.where("salts > 1"))
    )


class EditLinkSink(EditStreamConsumer):
    """Appends the `links` of every valid edit, even superseded ones, and writes invalid edits to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str, grid: Grid = DEFAULT_GRID):
        super().__init__(spark, folder)
        self.grid = grid
        link_schema = {
            "position": "INT",
            "osm_id": "BIGINT",
            "layer": "INT",
            "node_id": "BIGINT",
            "lon": "DOUBLE",
            "lat": "DOUBLE",
        }
        self.links = self.table("links", {"edit_id": "BIGINT"} | link_schema)
        self.quarantine = self.table("quarantine", schemas.WAY_EDITS | _REASON_SCHEMA)

    def prepare(self, edits: DataFrame) -> DataFrame:
        return validate_edits(edits, self.grid)

    def update(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        run_concurrently(
            self.spark,
            lambda: self.links.commit(
                batch_id, way_links(batch_df, self.grid, keep=("edit_id", "osm_id"))
            ),
            lambda: self.quarantine.commit(batch_id, _get_rejected_edits(batch_df)),
        )


class LiveTopologySink(EditStreamConsumer):
    """Maintains way, link and node tables that match a full rebuild from the edited ways after every batch.

    The way table tracks each way's latest edit, with tombstones for deleted or invalid ways, so stale and
    duplicate edits have no effect. Only nodes that gain or lose a link are rewritten. A node's ways are
    aggregated in hash buckets, so even on a hot node such as node 0, an edit only recomputes its own bucket
    and the rollup of the bucket totals.
    """

    minds_repeats = False

    def __init__(self, spark: SparkSession, folder: str, grid: Grid = DEFAULT_GRID):
        super().__init__(spark, folder)
        self.grid = grid
        versioned_way_schema = (
            schemas.TOPOLOGY_WAYS | _EDIT_ORDER_SCHEMA | {"is_live": "BOOLEAN"}
        )
        self.ways = self.table(
            "ways", versioned_way_schema, "way_id", found_by=["way_id"]
        )
        self.links = self.table(
            "links", schemas.TOPOLOGY_LINKS, "way_id", found_by=["way_id"]
        )
        self.visits = self.table(
            "visits",
            _BUCKET_KEY_SCHEMA | _FIRST_LINK_SCHEMA | {"visits": "BIGINT"},
            "way_id",
            found_by=[*_BUCKET_KEY_SCHEMA],
        )
        self.shares = self.table(
            "shares",
            _BUCKET_KEY_SCHEMA | _FIRST_LINK_SCHEMA | _USAGE_SCHEMA,
            *_BUCKET_KEY_SCHEMA,
            found_by=["node_id"],
        )
        self.nodes = self.table(
            "nodes", schemas.TOPOLOGY_NODES | _USAGE_SCHEMA, "node_id"
        )
        self.point_tags = self.table(
            "point_tags", {"node_id": "BIGINT", "tags": "STRING"}, found_by=["node_id"]
        )
        self.rejects = self.table(
            "rejects", schemas.WAYS | _REASON_SCHEMA | {"copies": "BIGINT"}
        )
        self.quarantine = self.table(
            "quarantine", schemas.WAY_EDITS | _REASON_SCHEMA, "edit_id"
        )

    def topology(self) -> Topology:
        """Return a snapshot of the way, node and link tables as of the latest batch committed to all three."""
        last_batch_ids = [
            table.last_batch for table in (self.ways, self.nodes, self.links)
        ]
        next_batch_id = 0 if None in last_batch_ids else min(last_batch_ids) + 1
        ways = (
            self.ways.read(next_batch_id)
            .where("is_live")
            .select(*schemas.TOPOLOGY_WAYS)
        )
        return Topology(
            ways,
            self.nodes.read(next_batch_id).select(*schemas.TOPOLOGY_NODES),
            self.links.read(next_batch_id),
        )

    def _tagged_nodes(
        self, bucket_totals: DataFrame, node_ids: DataFrame | None = None
    ) -> DataFrame:
        nodes = place_nodes(
            bucket_totals, **{name: F.sum(name) for name in _USAGE_SCHEMA}
        )
        return nodes.join(self.point_tags.read(matching=node_ids), "node_id", "left")

    def load(self, ways: DataFrame, points: DataFrame | None = None) -> None:
        """Bootstrap the topology tables from raw ways and optional points."""
        if points is not None:
            self.point_tags.create(tags_by_key(validate_points(points, self.grid)))
        with temporary_stages(self.spark) as stage:
            validated_ways = stage(validate_ways(ways, self.grid))
            links = way_links(validated_ways, self.grid)
            visits = _with_bucket(
                stage(node_visits_from_ways(validated_ways, self.grid))
            )
            bucket_totals = _preaggregate_hot_nodes(visits)
            run_concurrently(
                self.spark,
                lambda: self.ways.create(
                    valid_ways(
                        validated_ways,
                        "NULL AS edited_at",
                        "NULL AS edit_id",
                        "true AS is_live",
                    )
                ),
                lambda: self.links.create(links),
                lambda: self.visits.create(visits),
                lambda: self.shares.create(bucket_totals),
                lambda: self.nodes.create(self._tagged_nodes(bucket_totals)),
                lambda: self.rejects.create(
                    rejected_ways(ways, validated_ways, keep=stage)
                ),
            )

    def _winners(self, edits: DataFrame, batch_id: int) -> DataFrame:
        """Return each way's latest edit in the batch, unless the way table already has that edit or a newer one."""
        latest_edits = get_latest_edits(
            edits.selectExpr(
                "osm_id AS way_id", *EDIT_ORDER, f"{IS_DELETE} AS is_delete"
            ),
            "way_id",
        )
        stored_ways = self.ways.read(
            before=batch_id, matching=edits.selectExpr("osm_id AS way_id")
        )
        joined = latest_edits.join(
            stored_ways.select("way_id", struct(*EDIT_ORDER).alias("stamp")),
            "way_id",
            "left",
        )
        return joined.where("stamp IS NULL OR stamp < struct(edited_at, edit_id)").drop(
            "stamp"
        )

    def _update_nodes(
        self, way_ids: DataFrame, new_visits: DataFrame, batch_id: int, stage: Stage
    ) -> None:
        """Recompute every node referenced by the old or new version of the replaced ways."""
        retracted_links = _with_bucket(
            self.links.read(before=batch_id, matching=way_ids)
        )
        affected_buckets = stage(
            union_all(retracted_links, new_visits)
            .select(*_BUCKET_KEY_SCHEMA)
            .distinct()
        )
        unchanged_visits = self.visits.read(
            before=batch_id, matching=affected_buckets
        ).join(way_ids, "way_id", "left_anti")
        updated_totals = stage(
            _aggregate_bucket_totals(unchanged_visits.unionByName(new_visits))
        )
        node_ids = affected_buckets.select("node_id")
        unchanged_totals = self.shares.read(before=batch_id, matching=node_ids).join(
            affected_buckets, [*_BUCKET_KEY_SCHEMA], "left_anti"
        )
        nodes = self._tagged_nodes(
            unchanged_totals.unionByName(updated_totals), node_ids
        )
        run_concurrently(
            self.spark,
            lambda: self.visits.commit(batch_id, new_visits, removed=way_ids),
            lambda: self.shares.commit(
                batch_id, updated_totals, removed=affected_buckets
            ),
            lambda: self.nodes.commit(batch_id, nodes, removed=node_ids.distinct()),
        )

    def update(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        latest_edits, validated_edits = run_concurrently(
            self.spark,
            lambda: stage(self._winners(batch_df, batch_id)),
            lambda: stage(
                validate_edits(batch_df.dropDuplicates(["edit_id"]), self.grid)
            ),
        )
        edits_to_apply = validated_edits.join(latest_edits, "edit_id", "left_semi")
        tombstones = union_all(
            latest_edits.where("is_delete"), edits_to_apply.where("fault IS NOT NULL")
        ).select("way_id", *EDIT_ORDER)
        ways = union_all(
            valid_ways(edits_to_apply, *EDIT_ORDER, "true AS is_live"),
            tombstones.withColumn("is_live", lit(False)),
        )
        new_links = way_links(edits_to_apply, self.grid).select(*schemas.TOPOLOGY_LINKS)
        new_visits = _with_bucket(node_visits_from_ways(edits_to_apply, self.grid))
        run_concurrently(
            self.spark,
            lambda: self._update_nodes(
                latest_edits.select("way_id"), new_visits, batch_id, stage
            ),
            lambda: self.ways.commit(batch_id, ways),
            lambda: self.links.commit(batch_id, new_links, removed=latest_edits),
            lambda: self.quarantine.commit(
                batch_id, _get_rejected_edits(validated_edits)
            ),
        )


class NodeTagSink(EditStreamConsumer):
    """Upserts point edits into `tags`, one row per node and tag key, and writes unmatched edits to `misses`.

    Each tag key tracks the latest edit that set or unset it, so out-of-order and duplicate edits do not affect
    the result. The first batch copies `nodes` into a bucketed table, so later batches read only matching buckets.
    """

    minds_repeats = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        nodes: DataFrame,
        grid: Grid = DEFAULT_GRID,
    ):
        super().__init__(spark, folder)
        self._given_nodes, self.grid = nodes, grid
        self.nodes = self.table(
            "nodes", {"node_id": "BIGINT", "tags": "STRING"}, found_by=["node_id"]
        )
        tag_schema = {"node_id": "BIGINT", "tag_key": "STRING", "tag_value": "STRING"}
        self.tags = self.table(
            "tags",
            tag_schema | _EDIT_ORDER_SCHEMA,
            "node_id",
            "tag_key",
            found_by=["node_id"],
        )
        self.misses = self.table(
            "misses", schemas.POINT_EDITS | _REASON_SCHEMA, "edit_id"
        )

    def update(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        if self.nodes.last_batch is None:
            self.nodes.create(self._given_nodes)
        nodes = stage(
            self.nodes.read(
                matching=valid_points(batch_df, self.grid).selectExpr(
                    "point_key AS node_id"
                )
            )
        )
        match_results = match_point_edits(batch_df, nodes, self.grid, stage)
        matched_edits = match_results.where("reason IS NULL")
        matched_node_ids = matched_edits.select("node_id").distinct()
        tag_cols = inline(tag_entries()).alias("tag_key", "tag_value")
        candidates = union_all(
            matched_edits.select("node_id", tag_cols, *EDIT_ORDER),
            self.tags.read(before=batch_id, matching=matched_node_ids),
            nodes.join(matched_node_ids, "node_id", "left_semi").select(
                "node_id", tag_cols
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self.tags.commit(
                batch_id, latest_per_key(candidates, self.tags.key, EDIT_ORDER)
            ),
            lambda: self.misses.commit(
                batch_id, match_results.where("reason IS NOT NULL").distinct()
            ),
        )
