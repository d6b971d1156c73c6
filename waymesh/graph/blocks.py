"""Partition graphs into blocks of edges.

Paths in a street network can span thousands of edges, so message passing with one shuffle per hop is too
slow. Instead, edges are partitioned by `locality` into compact blocks of bounded size. Each block is solved
within one task, and only data about its *ports* (boundary nodes shared with other blocks) is shuffled.
Because partitioning is by edge rather than by node, a high-degree node is simply a port of many blocks.
"""

import math
from collections.abc import Callable, Sequence
from copy import copy
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from waymesh.functions.frames import union_all
from waymesh.session import block_edges
from waymesh.sources.scratch import stage, stage_measured

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

_MIN_EDGES_PER_TASK = 20_000
_MIN_REDUCTION_RATIO = 0.2
_PLACEHOLDER_FRACTION = 0.1


class Graph(NamedTuple):
    """An edge DataFrame with `src`, `dst` and `locality` columns, plus its edge count and target block count."""

    edges: DataFrame
    size: int
    blocks: int

    @classmethod
    def of(cls, edges: DataFrame, ids_follow_place: bool = False) -> "Graph":
        """Stage the edges and choose a block count that keeps every core busy.

        A placeholder coordinate shared by many nodes would put unrelated streets in the same blocks. In that
        case, edges are partitioned by node id instead, provided ids correlate with location (`ids_follow_place`).
        """
        spark = edges.sparkSession
        top_locality_count = expr(
            "coalesce(get(approx_top_k(locality, 1, 100), 0).count, 0)"
        )
        staged, metrics = stage_measured(
            edges, size=count("*"), commonest=top_locality_count
        )
        edge_count = metrics["size"]
        if (
            ids_follow_place
            and metrics["commonest"] > _PLACEHOLDER_FRACTION * edge_count
        ):
            staged = staged.withColumn(
                "locality", expr("if(src = 0 OR dst = 0, src + dst, least(src, dst))")
            )
        parallelism = min(
            spark.sparkContext.defaultParallelism, 2 + edge_count // _MIN_EDGES_PER_TASK
        )
        return cls(
            staged,
            edge_count,
            max(parallelism, _required_block_count(spark, edge_count)),
        )

    @classmethod
    def contracted(cls, edges: DataFrame, edge_count: int) -> "Graph":
        """Build a graph from contracted edges, using as few blocks as the block size limit allows."""
        return cls(
            edges, edge_count, _required_block_count(edges.sparkSession, edge_count)
        )

    def in_blocks(self) -> DataFrame:
        """Range-partition the edges into one partition per block."""
        return self.edges.repartitionByRange(
            self.blocks, "locality", "src", "dst"
        ).drop("locality")


def _required_block_count(spark: SparkSession, edge_count: int) -> int:
    return max(1, math.ceil(edge_count / block_edges(spark)))


def to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed arcs, one in each direction."""
    other_columns = [column for column in edges.columns if column not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def get_distinct_nodes(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct edge endpoints as `node`, along with any `extra_columns`."""
    return edges.selectExpr(
        "explode(array(src, dst)) AS node", *extra_columns
    ).distinct()


class Blocks:
    """A partitioned graph in which each edge has a fixed `block` assignment."""

    def __init__(self, graph: Graph):
        self.count = graph.blocks
        if self.count == 1:
            self.edges = graph.edges.drop("locality").withColumn("block", lit(0))
        else:
            self.edges = stage(
                graph.in_blocks().withColumn("block", spark_partition_id())
            )

    def members(self) -> DataFrame:
        """Return one row per (`node`, `block`) pair.

        `is_port` flags nodes that appear in multiple blocks, and `is_first` flags each node's lowest-numbered block.
        """
        node_window = "OVER (PARTITION BY node)"
        return get_distinct_nodes(self.edges, "block").selectExpr(
            "node",
            "block",
            f"count(*) {node_window} > 1 AS is_port",
            f"block = min(block) {node_window} AS is_first",
        )

    def solve(
        self,
        kernel: Kernel,
        schema: str,
        inputs: DataFrame,
        block_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Cogroup the edges and `inputs` by block and apply `kernel`, optionally restricted to `block_ids`."""

        def group_by_block(df: DataFrame) -> DataFrame:
            filtered = (
                df
                if block_ids is None or len(block_ids) == self.count
                else df.where(col("block").isin(list(block_ids)))
            )
            return (
                filtered.toDF(*filtered.columns)
                .repartitionById(self.count, "block")
                .groupBy("block")
            )

        return (
            group_by_block(self.edges)
            .cogroup(group_by_block(inputs))
            .applyInArrow(kernel, schema)
        )

    def holding(self, df: DataFrame, block_count: int | None = None) -> "Blocks":
        """Return a copy whose kernels receive `df` instead of the edges, optionally with a different block count."""
        blocks = copy(self)
        blocks.edges, blocks.count = df, block_count or self.count
        return blocks


class ReductionResult(NamedTuple):
    decided: DataFrame
    rest: Graph | None


def reduce_graph(graph: Graph, kernel: Kernel, schema: str) -> ReductionResult:
    """Iteratively contract each block to a smaller equivalent graph on its ports, merging blocks between levels.

    `kernel` receives a block's edges and ports. Output rows flagged `decided` are final results; the others are
    the next level's edges. A block without ports is resolved completely. If a level barely shrinks the graph
    (e.g. one with poor locality or a single very long chain), the remainder is returned as `rest` for a fallback
    algorithm that does not rely on locality.
    """
    results = []
    while True:
        blocks = Blocks(graph)
        output = blocks.solve(
            kernel,
            f"{schema}, decided BOOLEAN, locality INT",
            blocks.members().where("is_port"),
        )
        staged, metrics = stage_measured(output, left=expr("count_if(NOT decided)"))
        results.append(staged.where("decided").drop("decided"))
        remaining = Graph.contracted(
            staged.where("NOT decided").drop("decided"), metrics["left"]
        )
        if not remaining.size or (
            remaining.blocks > 1
            and remaining.size > (1 - _MIN_REDUCTION_RATIO) * graph.size
        ):
            return ReductionResult(
                union_all(*results), remaining if remaining.size else None
            )
        graph = remaining
