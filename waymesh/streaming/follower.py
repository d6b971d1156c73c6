"""Base class for exactly-once micro-batch processing, and a helper to replay a stored feed."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waymesh.operators.edits import arrival_batch
from waymesh.session import run_concurrently
from waymesh.sources.change_table import ChangeTable
from waymesh.sources.files import Files
from waymesh.sources.schemas import Schema
from waymesh.sources.scratch import (
    Stage,
    releasing_scratch,
    scratch_folder,
    temporary_stages,
)

_HOUR = "unix_seconds(edited_at) div 3600 AS hour"


class EditStreamConsumer(ABC):
    """Incrementally updates the tables under `folder` from a stream of edits.

    Arbitrarily late edits are accepted, so there is no watermark on `edited_at`. Commits are idempotent by
    batch ID, so a batch that Spark retries after a failure is applied exactly once. If `minds_repeats` is set,
    edits are deduplicated by ID. Seen IDs are stored in a table by hour, which avoids unbounded streaming state.
    """

    minds_repeats = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"
        self._tables: list[ChangeTable] = []
        self._edit_ids = self.table(
            "edit_ids", {"hour": "BIGINT", "edit_id": "BIGINT"}, found_by=["hour"]
        )

    def table(
        self, name: str, schema: Schema, *key_cols: str, found_by: Sequence[str] = ()
    ) -> ChangeTable:
        self._tables.append(
            ChangeTable(
                self.spark, f"{self.folder}/{name}", schema, key_cols, found_by=found_by
            )
        )
        return self._tables[-1]

    def prepare(self, edits: DataFrame) -> DataFrame:
        """Apply the job's stateless, row-level transformations."""
        return edits

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int, stage: Stage) -> None:
        """Commit one batch of prepared rows. `stage` materializes intermediate results until the batch ends."""

    @releasing_scratch()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch of prepared rows. Batch IDs must be increasing, starting from 1."""
        with temporary_stages(self.spark) as stage:
            self.update(stage(batch_df), batch_id, stage)

    @releasing_scratch()
    def _apply_unseen(self, edits: DataFrame, batch_id: int) -> None:
        with temporary_stages(self.spark) as stage:
            edits = stage(edits.dropDuplicates(["edit_id"]))
            seen_ids = self._edit_ids.read(
                before=batch_id, matching=edits.selectExpr(_HOUR, "edit_id")
            )
            new_edits = edits.join(seen_ids, "edit_id", "left_anti")
            run_concurrently(
                self.spark,
                lambda: self.apply(self.prepare(new_edits), batch_id),
                lambda: self._edit_ids.commit(
                    batch_id, new_edits.selectExpr(_HOUR, "edit_id")
                ),
            )

    def start(
        self, edits: DataFrame, forget_after: str | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start a streaming query on `edits`, resuming from this folder's checkpoint if it exists.

        If the source guarantees a bound on how far out of `received_at` order rows can arrive, such as "7 days",
        pass it as `forget_after`. Deduplication then uses Spark's state store, with that watermark delay.
        """
        if any(table.last_batch for table in self._tables) and not Files(
            self.spark
        ).exists(self.checkpoint):
            raise RuntimeError(
                f"{self.folder} holds batches of another feed, whose numbers a new stream would reuse"
            )
        if self.minds_repeats and not forget_after:
            writer = edits.writeStream.foreachBatch(
                lambda df, epoch_id: self._apply_unseen(df, epoch_id + 1)
            )
        else:
            if self.minds_repeats:
                edits = edits.withWatermark("received_at", forget_after).dropDuplicates(
                    ["edit_id", "received_at"]
                )
            writer = self.prepare(edits).writeStream.foreachBatch(
                lambda df, epoch_id: self.apply(df, epoch_id + 1)
            )
        writer = writer.option("checkpointLocation", self.checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()


def replay(feed: DataFrame, consumer: EditStreamConsumer, num_batches: int = 3) -> None:
    """Replay a stored feed through a new consumer in arrival order, restarting the query once at the midpoint."""
    spark = feed.sparkSession
    with scratch_folder(spark, "replay") as temp_dir:
        if temp_dir.exists(consumer.checkpoint):
            raise FileExistsError(f"{consumer.folder} already follows another stream")
        staging_path = f"{temp_dir.path}/waiting"
        input_path = f"{temp_dir.path}/inbox"
        feed.withColumn("delivery", arrival_batch(feed, num_batches)).write.partitionBy(
            "delivery"
        ).parquet(staging_path)
        partition_ids = [
            i
            for i in range(num_batches)
            if temp_dir.exists(f"{staging_path}/delivery={i}")
        ]
        temp_dir.make_folder(input_path)
        edits = (
            spark.readStream.schema(feed.schema)
            .option("recursiveFileLookup", True)
            .parquet(input_path)
        )
        midpoint = (len(partition_ids) + 1) // 2
        for run_partition_ids in filter(
            None, (partition_ids[:midpoint], partition_ids[midpoint:])
        ):
            query = consumer.start(edits)
            try:
                for partition_id in run_partition_ids:
                    temp_dir.move(
                        f"{staging_path}/delivery={partition_id}",
                        f"{input_path}/{partition_id}",
                    )
                    query.processAllAvailable()
            finally:
                query.stop()
