"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.waymesh.hotKeyRows"
BLOCK_EDGES = "spark.waymesh.blockEdges"


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return (
        SparkSession.builder.appName("waymesh")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is salted across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def block_edges(spark: SparkSession) -> int:
    """Return the number of edges that each task of a graph algorithm holds in memory."""
    return int(spark.conf.get(BLOCK_EDGES, "500000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or zstd if unset, because Spark's default compresses digits and UUIDs poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results. A failure is raised only after all finish."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
