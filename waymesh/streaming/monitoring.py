"""Streaming jobs that monitor edit activity, changesets and edit conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, countDistinct, expr, lit

from waymesh.functions.frames import union_all
from waymesh.functions.geodesy import place
from waymesh.functions.geometry import with_parsed_geometry
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.operators.edits import IS_DELETE
from waymesh.operators.skew import hot_keys, salted_join
from waymesh.operators.ways import validate_rows
from waymesh.session import run_concurrently
from waymesh.sources.scratch import Stage
from waymesh.streaming.follower import EditStreamConsumer

_MICROS_PER_SECOND = 1_000_000


def _slot(timestamp_col: str, slot_seconds: int) -> str:
    """Return a SQL expression for the index of the time slot (tumbling window) containing a timestamp."""
    return f"floor(unix_seconds({timestamp_col}) / {slot_seconds})"


class ActivityMonitor(EditStreamConsumer):
    """Maintains `activity`: counts of edits, distinct ways, deletes, late and invalid edits per UTC hour and tile."""

    _COUNTS = ("edit_count", "way_count", "delete_count", "late_count", "faulty_count")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_seconds: int = 600,
        grid: Grid = DEFAULT_GRID,
    ):
        super().__init__(spark, folder)
        self.late_seconds, self.grid = late_seconds, grid
        key_schema = {"hour_start": "TIMESTAMP_LTZ", "tile": "STRING"}
        count_schema = dict.fromkeys(self._COUNTS, "BIGINT")
        self.counted_ways = self.table(
            "counted_ways", key_schema | {"osm_id": "BIGINT"}, found_by=["hour_start"]
        )
        self.activity = self.table(
            "activity", key_schema | count_schema, *key_schema, found_by=["hour_start"]
        )

    def prepare(self, edits: DataFrame) -> DataFrame:
        tile = coalesce(self.grid.tile_name(place("get(vertices, 0).")), lit("none"))
        return (
            validate_rows(edits, self.grid)
            .withColumn("tile", tile)
            .selectExpr(
                f"timestamp_seconds({_slot('edited_at', 3600)} * 3600) AS hour_start",
                "tile",
                "osm_id",
                "1 AS edit_count",
                f"int({IS_DELETE}) AS delete_count",
                f"int(unix_micros(received_at) - unix_micros(edited_at) > {self.late_seconds * _MICROS_PER_SECOND}) AS late_count",
                f"int(NOT {IS_DELETE} AND fault IS NOT NULL) AS faulty_count",
            )
        )

    def update(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        """Merge the batch into the stored totals, so the stream needs no aggregation state."""
        key_cols = self.activity.key
        ways = batch_df.select(*self.counted_ways.schema)
        new_ways = ways.distinct().join(
            self.counted_ways.read(before=batch_id, matching=ways),
            ways.columns,
            "left_anti",
        )
        stored_totals = self.activity.read(
            before=batch_id, matching=batch_df.select(*key_cols)
        )
        partial_counts = union_all(
            stored_totals, batch_df, new_ways.withColumn("way_count", lit(1))
        )
        totals = partial_counts.groupBy(*key_cols).agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
        run_concurrently(
            self.spark,
            lambda: self.counted_ways.commit(batch_id, new_ways),
            lambda: self.activity.commit(batch_id, totals),
        )


class ChangesetSink(EditStreamConsumer):
    """Maintains `changesets`: each editor's edits sessionized by an inactivity gap, with bounding boxes.

    A session window would send all of a bot's edits to one task and could not reopen a closed session.
    Instead, edits are pre-aggregated into time slots of `gap_seconds`, so an editor's edits in one slot always
    belong to the same changeset. The number of intervals per editor is then bounded by elapsed time rather
    than edit volume, and only the changesets affected by a batch are recomputed.
    """

    _BOX = ("min_lon", "min_lat", "max_lon", "max_lat")

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 3600):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        interval_schema = {
            "editor": "STRING",
            "opened_at": "TIMESTAMP_LTZ",
            "closed_at": "TIMESTAMP_LTZ",
            "edit_count": "BIGINT",
        }
        bbox_schema = dict.fromkeys(self._BOX, "DOUBLE")
        self.fragments = self.table(
            "fragments",
            interval_schema | bbox_schema | {"slot": "BIGINT", "osm_id": "BIGINT"},
            found_by=["slot"],
        )
        self.changesets = self.table(
            "changesets",
            interval_schema | {"way_count": "BIGINT"} | bbox_schema,
            "editor",
            "opened_at",
            found_by=["editor"],
        )

    def prepare(self, edits: DataFrame) -> DataFrame:
        return with_parsed_geometry(edits.where("editor IS NOT NULL")).selectExpr(
            "editor",
            f"{_slot('edited_at', self.gap_seconds)} AS slot",
            "osm_id",
            "edited_at AS opened_at",
            "edited_at AS closed_at",
            "1L AS edit_count",
            *(
                f"array_{bound[:3]}(vertices.{bound[4:]}) AS {bound}"
                for bound in self._BOX
            ),
        )

    def _merged(self, df: DataFrame, *key_cols: str) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            F.min("opened_at").alias("opened_at"),
            F.max("closed_at").alias("closed_at"),
            F.sum("edit_count").alias("edit_count"),
            countDistinct("osm_id").alias("way_count"),
            *(expr(f"{bound[:3]}({bound}) AS {bound}") for bound in self._BOX),
        )

    def _touched_spans(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the intervals of the batch and of the stored changesets it affects, with a new `changeset` index."""
        new_intervals = self._merged(batch_df, "editor", "slot").selectExpr(
            "editor", "opened_at", "closed_at", "true AS is_new"
        )
        stored_changesets = self.changesets.read(
            before=batch_id, matching=batch_df.select("editor")
        )
        intervals = new_intervals.union(
            stored_changesets.selectExpr(
                "editor", "opened_at", "closed_at", "false AS is_new"
            )
        )
        window_prefix = "OVER (PARTITION BY editor ORDER BY opened_at, is_new ROWS BETWEEN UNBOUNDED PRECEDING AND"
        gap_expr = f"unix_micros(opened_at) - unix_micros(max(closed_at) {window_prefix} 1 PRECEDING))"
        return (
            intervals.selectExpr(
                "*", f"{gap_expr} > {self.gap_seconds * _MICROS_PER_SECOND} AS opens"
            )
            .selectExpr(
                "*", f"count_if(opens) {window_prefix} CURRENT ROW) AS changeset"
            )
            .selectExpr(
                "*", "max(is_new) OVER (PARTITION BY editor, changeset) AS is_touched"
            )
            .where("is_touched")
        )

    def update(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        intervals, _ = run_concurrently(
            self.spark,
            lambda: stage(self._touched_spans(batch_df, batch_id)),
            lambda: self.fragments.commit(
                batch_id, self._merged(batch_df, "editor", "slot", "osm_id")
            ),
        )
        start_slot = _slot("opened_at", self.gap_seconds)
        end_slot = _slot("closed_at", self.gap_seconds)
        slots = intervals.selectExpr(
            "editor",
            "changeset",
            f"explode(sequence({start_slot}, {end_slot})) AS slot",
        ).distinct()
        candidate_fragments = self.fragments.read(
            before=batch_id + 1, matching=slots.select("slot")
        )
        fragments = salted_join(candidate_fragments, slots, ["editor", "slot"])
        self.changesets.commit(
            batch_id,
            self._merged(fragments, "editor", "changeset"),
            removed=intervals.where("NOT is_new"),
        )


class ConflictSink(EditStreamConsumer):
    """Appends to `conflicts` each pair of edits to the same way by different editors within `window_seconds`.

    Each edit is first joined to the other editors of its way in the same or adjacent time slots, and only
    then to their edits. This avoids a quadratic self-join when a bot repeatedly edits a single way.
    """

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int = 600):
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        edit_struct_type = "STRUCT<micros: BIGINT, edit_id: BIGINT, is_delete: BOOLEAN>"
        seen_schema = {
            "osm_id": "BIGINT",
            "slot": "BIGINT",
            "editor": "STRING",
            "edit": edit_struct_type,
        }
        self.seen = self.table("seen", seen_schema, found_by=["slot"])
        id_schema = dict.fromkeys(
            ("first_edit_id", "second_edit_id", "osm_id"), "BIGINT"
        )
        self.conflicts = self.table(
            "conflicts", id_schema | {"gap_seconds": "INT", "with_delete": "BOOLEAN"}
        )

    def prepare(self, edits: DataFrame) -> DataFrame:
        edit_expr = f"named_struct('micros', unix_micros(edited_at), 'edit_id', edit_id, 'is_delete', {IS_DELETE}) AS edit"
        edits_with_editor = edits.where("editor IS NOT NULL")
        return edits_with_editor.selectExpr(
            "osm_id",
            f"{_slot('edited_at', self.window_seconds)} AS slot",
            "editor",
            edit_expr,
        )

    def update(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        exploded_edits = batch_df.selectExpr(
            "osm_id",
            "explode(sequence(slot - 1, slot + 1)) AS slot",
            "editor AS own_editor",
            "edit AS own",
        )
        stored_edits = stage(
            self.seen.read(
                before=batch_id, matching=exploded_edits.select("osm_id", "slot")
            )
        )
        candidates = union_all(stored_edits.withColumn("is_old", lit(True)), batch_df)
        skewed_keys = hot_keys(candidates, "osm_id")

        editor_matches = salted_join(
            exploded_edits,
            candidates.select("osm_id", "slot", "editor").distinct(),
            ["osm_id", "slot"],
            skewed_keys,
        )
        edit_pairs = salted_join(
            editor_matches.where("editor != own_editor"),
            candidates,
            ["osm_id", "slot", "editor"],
            skewed_keys,
        )
        gap_expr = "abs(own.micros - edit.micros)"
        conflicts = edit_pairs.where(
            f"{gap_expr} <= {self.window_seconds * _MICROS_PER_SECOND} AND (is_old OR edit < own)"
        ).selectExpr(
            "least(edit, own).edit_id AS first_edit_id",
            "greatest(edit, own).edit_id AS second_edit_id",
            "osm_id",
            f"{gap_expr} div {_MICROS_PER_SECOND} AS gap_seconds",
            "edit.is_delete OR own.is_delete AS with_delete",
        )
        run_concurrently(
            self.spark,
            lambda: self.seen.commit(batch_id, batch_df),
            lambda: self.conflicts.commit(batch_id, conflicts),
        )
