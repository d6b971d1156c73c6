"""Bucketing of nodes and links by node id, so that they can be joined without a shuffle.

Links are bucketed by `home`, which is the node id unless the node is a hot key: node 0 alone would put a tenth of
the table in one bucket. Hot-key links are distributed across all buckets in a separate partition, and their few
nodes are broadcast for the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import broadcast, col, when, xxhash64

from waymesh.operators.skew import hot_keys, salted_join
from waymesh.sources.scratch import stage_with_count

_BROADCAST_NODES = 1_000_000


def bucketed_writer(df: DataFrame, key: Sequence[str], buckets: int) -> DataFrameWriter:
    """Return a writer that produces one sorted file per bucket. `key` must be `node_id` or, for links, include it."""
    if list(key) == ["node_id"]:
        return (
            df.repartition(buckets, "node_id")
            .write.bucketBy(buckets, "node_id")
            .sortBy("node_id")
        )
    flagged = (
        hot_keys(df, "node_id")
        .with_salts(df, col("node_id"))
        .withColumn("is_spread", col("salts") > 1)
    )
    bucket_key = (
        when(col("is_spread"), xxhash64(*key)).otherwise(col("node_id")).alias("home")
    )
    partitioned = flagged.select(*df.columns, bucket_key, "is_spread").repartition(
        buckets, "home"
    )
    return (
        partitioned.write.partitionBy("is_spread")
        .bucketBy(buckets, "home")
        .sortBy("home")
    )


@dataclass(frozen=True)
class BucketedLinks:
    """Links (`way_id`, `position`, `node_id`), split into those bucketed by node id and those with hot keys."""

    settled: DataFrame
    spread: DataFrame

    @classmethod
    def of(cls, table: DataFrame) -> "BucketedLinks | None":
        if not {"home", "is_spread"} <= set(table.columns):
            return None
        return cls(
            table.where("NOT is_spread").selectExpr(
                "way_id", "position", "home AS node_id"
            ),
            table.where("is_spread").select("way_id", "position", "node_id"),
        )

    @cached_property
    def _hot_nodes(self) -> tuple[DataFrame, int]:
        return stage_with_count(self.spread.select("node_id").distinct())

    def join(self, nodes: DataFrame, how: str = "inner") -> DataFrame:
        """Join all links to `nodes`, a subset of the node table's rows and columns."""
        hot_ids, hot_count = self._hot_nodes
        if hot_count <= _BROADCAST_NODES:
            hot_nodes = nodes.join(broadcast(hot_ids), "node_id", "left_semi")
            hot_links = self.spread.join(broadcast(hot_nodes), "node_id", how)
        else:
            hot_links = salted_join(
                self.spread,
                nodes.join(hot_ids, "node_id", "left_semi"),
                "node_id",
                how=how,
            )
        return self.settled.join(nodes, "node_id", how).unionByName(hot_links)
