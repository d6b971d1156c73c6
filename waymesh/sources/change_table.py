"""Upserts into plain Parquet, with a cost proportional to batch size rather than table size."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from waymesh.functions.frames import estimated_bytes
from waymesh.operators.sieve import sparse_join
from waymesh.operators.skew import hot_keys, salted_join
from waymesh.session import parquet_codec
from waymesh.sources.files import Files
from waymesh.sources.schemas import Schema, ddl

BUCKET_ROWS = "spark.waymesh.bucketRows"
_COMMITTED = re.compile(r"(base|merged|change)-(\d+)\.committed")
_CHANGE_COLUMNS = {"batch": "BIGINT", "is_removal": "BOOLEAN"}
_SLOTS_PER_BUCKET = 1 << 14
_ROW_GROUP_ROWS = 512
# Above this many slots, a lookup skips predicate pushdown and scans its buckets in full.
_MOST_PUSHED_SLOTS = 100_000


class ChangeTable:
    """A merge-on-read table stored as a base snapshot and numbered change batches.

    A batch replaces all rows for each `key` it contains; without a key it appends. A batch becomes visible only
    once its commit marker exists, and batch numbers that are already committed are skipped. A job that derives
    batch n from `read(before=n)` is therefore idempotent and can be interrupted and retried at any point.

    Every `compact_after` batches, the changes are compacted into one folder with only the latest rows per key. The
    base is rewritten only when the cumulative cost of reading the changes reaches the cost of a rewrite, so small
    batches avoid rewriting a large table. Older folders are retained for active readers and may be expired
    externally.

    A large base is hashed on the `found_by` lookup columns into slots of a few rows. Rows are sorted by slot and
    stored in small row groups within evenly sized buckets. A lookup on those columns opens only the buckets for its
    slots, and Parquet dictionary filtering skips the row groups that contain none of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        key: Sequence[str] = (),
        compact_after: int = 64,
        found_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.compact_after = compact_after
        self.found_by = list(found_by)
        self._files = Files(spark)
        self._codec = parquet_codec(spark)

    def _path(self, kind: str, batch: int) -> str:
        return f"{self.folder}/{kind}-{batch:010d}"

    def _versions(self, before: int | None = None) -> tuple[list[int], dict[int, str]]:
        """Return the latest base batch, if any, and the later change folders keyed by the last batch in each."""
        markers = filter(
            None,
            (
                _COMMITTED.fullmatch(child.name)
                for child in self._files.children(self.folder)
            ),
        )
        committed = [
            (marker[1], int(marker[2]))
            for marker in markers
            if before is None or int(marker[2]) < before
        ]
        base = [batch for kind, batch in committed if kind == "base"][-1:]
        merged = [
            batch
            for kind, batch in committed
            if kind == "merged" and batch > max(base, default=-1)
        ][-1:]
        unmerged = [
            batch
            for kind, batch in committed
            if kind == "change" and batch > max(base + merged, default=-1)
        ]
        return base, {
            batch: self._path("merged" if batch in merged else "change", batch)
            for batch in merged + unmerged
        }

    def _scan(self, paths: list[str], schema: Schema) -> DataFrame:
        return self.spark.read.schema(ddl(schema)).parquet(*paths).select(*schema)

    def _slot(self, buckets: int) -> Column:
        return pmod(xxhash64(*self.found_by), buckets * _SLOTS_PER_BUCKET).alias(
            "base_slot"
        )

    def _base(self, batch: int, matching: DataFrame | None) -> DataFrame:
        """Read a base snapshot, pruning the buckets and slots that cannot contain matching rows."""
        path = self._path("base", batch)
        can_prune = matching is not None and set(self.found_by) <= set(matching.columns)
        buckets = int(self._files.read_text(f"{path}/_buckets")) if can_prune else 1
        if buckets == 1:
            return self._scan([path], self.schema)
        slots_df = (
            self._typed(matching, self.found_by).select(self._slot(buckets)).distinct()
        )
        slots = [
            slot
            for (slot,) in slots_df.orderBy("base_slot")
            .limit(_MOST_PUSHED_SLOTS + 1)
            .collect()
        ]
        if len(slots) > _MOST_PUSHED_SLOTS:
            slots, bucket_ids = [], {
                row[0]
                for row in slots_df.selectExpr(f"base_slot % {buckets}")
                .distinct()
                .collect()
            }
        else:
            bucket_ids = {slot % buckets for slot in slots}
        folders = {f"bucket={bucket}" for bucket in bucket_ids}
        paths = [
            child.path for child in self._files.children(path) if child.name in folders
        ]
        if not slots or not self._files.exists(f"{path}/_slotted"):
            return self._scan(paths, self.schema)
        df = self._scan(paths, self.schema | {"base_slot": "BIGINT"})
        return df.where(f"base_slot IN ({', '.join(map(str, slots))})").drop(
            "base_slot"
        )

    def _write_base(self, batch: int, df: DataFrame) -> None:
        path = self._path("base", batch)
        rows_per_bucket = int(self.spark.conf.get(BUCKET_ROWS, "500000"))
        buckets = (
            max(math.ceil(df.count() / rows_per_bucket), 1) if self.found_by else 1
        )
        writer = df.write
        if buckets > 1:
            bucketed = df.withColumn("bucket", self._slot(buckets) % buckets).hint(
                "rebalance", "bucket"
            )
            writer = (
                bucketed.select("*", self._slot(buckets))
                .sortWithinPartitions("bucket", "base_slot")
                .write
            )
            writer = writer.partitionBy("bucket").option(
                "parquet.block.row.count.limit", _ROW_GROUP_ROWS
            )
        writer.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite", compression=self._codec
        )
        self._files.write_text(f"{path}/_buckets", str(buckets))
        if buckets > 1:
            self._files.write_text(f"{path}/_slotted", "")
        self._files.write_text(f"{path}.committed", "")

    def _changes(self, paths: list[str]) -> tuple[DataFrame, DataFrame]:
        """Return the rows and tombstones not superseded by a later batch, and the latest `batch` per changed key."""
        changes = self._scan(paths, self.schema | _CHANGE_COLUMNS)
        latest = changes.groupBy(*self.key).agg(F.max("batch").alias("batch"))
        return (
            changes.join(latest, latest.columns, "left_semi")
            if self.key and len(paths) > 1
            else changes
        ), latest

    def _compact(self, batch: int) -> None:
        base, changes = self._versions()
        paths = list(changes.values())
        base_paths = [self._path("base", base_batch) for base_batch in base]
        # The changes accumulate from zero, so each batch has read half their current size on average.
        change_bytes_read = (
            (batch - max(base, default=0))
            * estimated_bytes(self._scan(paths, self.schema))
            / 2
        )
        if change_bytes_read >= estimated_bytes(self._scan(base_paths, self.schema)):
            self._write_base(batch, self.read())
        else:
            path = self._path("merged", batch)
            self._changes(paths)[0].hint("rebalance").write.parquet(
                path, mode="overwrite", compression=self._codec
            )
            self._files.write_text(f"{path}.committed", "")

    def _typed(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.selectExpr(
            *(f"CAST({name} AS {self.schema[name]}) AS {name}" for name in columns)
        )

    @property
    def last_batch(self) -> int | None:
        base, changes = self._versions()
        return max([*base, *changes], default=None)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`.

        If `matching` is given, semi-join against it on all of its columns. This filter is applied before
        the merge, so a lookup on a large base shuffles little more than the rows it returns.
        """

        def filter_matching(df: DataFrame) -> DataFrame:
            if matching is not None:
                df = sparse_join(
                    df, matching.distinct(), matching.columns, how="left_semi"
                )
            return df.select(*self.schema)

        base, batches = self._versions(before)
        base_df = self._base(base[0], matching) if base else self._scan([], self.schema)
        paths = list(batches.values())
        if not self.key or not batches:
            return filter_matching(
                base_df.union(self._scan(paths, self.schema)) if batches else base_df
            )
        changes, latest = self._changes(paths)
        unchanged = salted_join(
            filter_matching(base_df),
            latest,
            self.key,
            hot_keys(base_df, self.key[0]),
            "left_anti",
        )
        return filter_matching(changes.where("NOT is_removal")).unionByName(unchanged)

    def create(self, df: DataFrame) -> None:
        """Write the initial rows as batch 0. Raise `FileExistsError` if the table already exists."""
        if self.last_batch is not None:
            raise FileExistsError(f"{self.folder} already holds a table")
        self._write_base(0, self._typed(df, self.schema))

    def commit(
        self, batch: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Commit a batch. Existing rows for the keys in `removed` are deleted even if `df` has no replacements."""
        base, batches = self._versions()
        if batch <= max([*base, *batches], default=-1):
            return
        changes = self._typed(df, self.schema).withColumn("is_removal", lit(False))
        if removed is not None:
            changes = changes.unionByName(
                self._typed(removed, self.key).withColumn("is_removal", lit(True)), True
            )
        path = self._path("change", batch)
        changes = changes.withColumn("batch", lit(batch).cast("long"))
        changes.write.parquet(path, mode="overwrite", compression=self._codec)
        self._files.write_text(f"{path}.committed", "")
        if len(batches) + 1 >= self.compact_after:
            self._compact(batch)
