"""Intermediate tables in the cluster's shared checkpoint folder.

Staging a table truncates lineage, survives executor loss, and gives the optimizer accurate size statistics. Results
are lazy and may depend on staged tables, so these are retained until `clear_scratch` is called or the process exits,
unless they were created within `releasing_scratch`.
"""

import atexit
import logging
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from waymesh.session import parquet_codec, run_concurrently
from waymesh.sources.files import WorkFolder

log = logging.getLogger(__name__)

Stage = Callable[[DataFrame], DataFrame]

_lock = threading.Lock()
_created_folders: list[WorkFolder] = []
_folder_registry: ContextVar[list[WorkFolder]] = ContextVar(
    "keeper", default=_created_folders
)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        if (
            checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir()
        ):
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="waymesh-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(f"file://{temp_dir}")
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """A new folder under `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    folder = WorkFolder(spark, _shared_root(spark), label)
    _folder_registry.get().append(folder)
    return folder


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """The caller's output folder, or else a new one under `spark.checkpoint.dir` that is left in place."""
    folder = (
        output_dir.rstrip("/")
        if output_dir
        else WorkFolder(spark, _shared_root(spark), "output").path
    )
    log.info("outputs go to %s", folder)
    return folder


def clear_scratch() -> None:
    """Delete the scratch folders created by this process, invalidating any DataFrames that still depend on them."""
    while _created_folders:
        _created_folders.pop().remove()


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created by the block or decorated job. Its result must not depend on them."""
    scoped_folders: list[WorkFolder] = []
    token = _folder_registry.set(scoped_folders)
    try:
        yield
    finally:
        _folder_registry.reset(token)
        for folder in scoped_folders:
            folder.remove()


@atexit.register
def _clear_at_exit() -> None:
    with suppress(Py4JError, ConnectionError):
        clear_scratch()


def _written(
    spark: SparkSession, rows: DataFrame, path: str, codec: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch table and return a DataFrame that reads from it."""
    return _written(
        rows.sparkSession, rows, scratch_folder(rows.sparkSession, "stage").path
    )


def stage_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stage, df) for df in dfs))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Stage]:
    """Yield a `stage` function whose tables are bound to `spark` and deleted when the context exits."""
    with WorkFolder(spark, _shared_root(spark), "temporary") as folder:
        yield lambda rows: _written(
            spark, rows, f"{folder.path}/{uuid4().hex}", parquet_codec(spark)
        )


class _Staged(NamedTuple):
    table: DataFrame
    measured: dict[str, Any]
    folder: WorkFolder

    @classmethod
    def of(cls, rows: DataFrame, **measures: Column) -> "_Staged":
        spark = rows.sparkSession
        observation = Observation()
        folder = scratch_folder(spark, "stage")
        observed_df = rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
        return cls(_written(spark, observed_df, folder.path), observation.get, folder)


def _read_parts(parts: list[_Staged]) -> DataFrame:
    first_df = parts[0].table
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(part.folder.path for part in parts)
    )


class RollingStage:
    """A rolling checkpoint for iterative state. Staging a new version deletes the previous one."""

    def __init__(self) -> None:
        self._version: _Staged | None = None

    def advance(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage `rows` and compute aggregate metrics in the same pass."""
        previous, self._version = self._version, _Staged.of(rows, **measures)
        if previous:
            previous.folder.remove()
        return self._version.table, self._version.measured


class GrowingStage:
    """Accumulates rows across iterations in a bounded number of staged tables, compacting only the smallest ones."""

    def __init__(self, most_parts: int = 8) -> None:
        self._most_parts = most_parts
        self._parts: list[_Staged] = []

    def append(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Append `rows`. Return all accumulated rows, superseding earlier results, and metrics for the new rows."""
        new_part = self._add(rows, **measures)
        if len(self._parts) > self._most_parts:
            parts_by_size = sorted(
                self._parts, key=lambda part: -part.measured["rows_written"]
            )
            self._parts, small_parts = (
                parts_by_size[: self._most_parts // 2],
                parts_by_size[self._most_parts // 2 :],
            )
            self._add(_read_parts(small_parts).hint("rebalance"))
            for part in small_parts:
                part.folder.remove()
        return _read_parts(self._parts), new_part.measured

    def _add(self, rows: DataFrame, **measures: Column) -> _Staged:
        self._parts.append(_Staged.of(rows, rows_written=count("*"), **measures))
        return self._parts[-1]


def stage_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, but also return aggregate metrics computed in the same pass."""
    return RollingStage().advance(rows, **measures)


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `stage`, but also return the row count."""
    staged_df, metrics = stage_measured(rows, rows_written=count("*"))
    return staged_df, metrics["rows_written"]
