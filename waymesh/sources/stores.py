"""Table stores backed by a folder of Parquet tables or the session catalog."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, to_json, unix_micros, xxhash64

from waymesh.functions.frames import union_all
from waymesh.session import parquet_codec
from waymesh.sources.buckets import BucketedLinks, bucketed_writer
from waymesh.sources.files import Files
from waymesh.sources.schemas import Schema, conform

COMPLETE = "complete"


class Scan(NamedTuple):
    """A table's parsed rows and, for text formats, each malformed `record`.

    A malformed record includes its `file`, its 1-based starting `line`, and its `problem`: `unclosed_quote`,
    `stray_quote`, `unfinished_escape`, `too_few_fields`, `too_many_fields`, `no_json_object`, `bad_encoding`, or
    `bad_value` with the first `field` that could not be cast to its type.
    """

    rows: DataFrame
    unreadable: DataFrame | None = None

    def whole(self, table: str) -> DataFrame:
        """Return the parsed rows, raising `ValueError` if any record is malformed."""
        if self.unreadable is not None and (sample := self.unreadable.first()):
            details = f"{sample.problem} on line {sample.line} of {sample.file}"
            raise ValueError(
                f"{table} has records that cannot be read, such as {sample.record[:200]!r} ({details})"
            )
        return self.rows


class Replacement:
    """A group of tables that are overwritten together. `tables` maps each name to the stored table."""

    def __init__(self, write_fn: Callable[[str, DataFrame, Sequence[str]], DataFrame]):
        self._write = write_fn
        self.tables: dict[str, DataFrame] = {}

    def write(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> None:
        self.tables[name] = self._write(name, df, key)


def _digest(*dfs: DataFrame) -> str:
    """Compute a content fingerprint of the DataFrames that is independent of row order."""
    hash_dfs = (
        df.select(
            xxhash64(lit(index), to_json(struct("*"))).cast("decimal(28)").alias("hash")
        )
        for index, df in enumerate(dfs)
    )
    return "{} {}".format(
        *union_all(*hash_dfs).agg(count("*"), F.sum("hash")).collect()[0]
    )


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint all files under `paths` by path, size and modification time, without opening them."""
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return _digest(files_df.select("path", "length", unix_micros("modificationTime")))


class TableStore(ABC):
    """Base class for reading and overwriting named tables and their notes (short text metadata entries)."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def load(self, name: str) -> DataFrame:
        """Load a table with all its columns."""

    @abstractmethod
    def replace(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with `df` and return the stored table.

        The `key` columns uniquely identify a row. A store may use them for indexing or physical layout.
        """

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def scan(self, name: str, schema: Schema, optional: Collection[str] = ()) -> Scan:
        """Scan a table and conform it to `schema`. Extra columns are ignored; missing ones must be `optional`."""
        return Scan(conform(self.load(name), schema, name, optional))

    def read(
        self, name: str, schema: Schema, optional: Collection[str] = ()
    ) -> DataFrame:
        """Return the rows from `scan`, raising if any record is malformed."""
        return self.scan(name, schema, optional).whole(name)

    def bucketed_links(self, name: str) -> BucketedLinks | None:
        """Return a link table's bucket layout if it allows a shuffle-free join with the nodes, otherwise None."""
        return None

    def version(self, *names: str) -> str:
        """Return a version string that is stable while the tables are unchanged."""
        return _digest(*map(self.load, names))

    @contextmanager
    def snapshot(self) -> Iterator[Self]:
        """Yield a point-in-time view for consistent reads across tables, if the store supports snapshots."""
        yield self

    @contextmanager
    def replacing(self, status_note: str) -> Iterator[Replacement]:
        """Overwrite tables as a group. `status_note` is `COMPLETE` only if they are consistent, even after a crash."""
        self.write_note(status_note, "being replaced")
        try:
            yield Replacement(self.replace)
        except Exception as exc:
            self.write_note(status_note, f"failed with {type(exc).__name__}")
            raise
        self.write_note(status_note, COMPLETE)

    def note(self, name: str) -> str | None:
        """Return the text of a note, or None if it was never written."""
        if not self.exists(name):
            return None
        row = self.fetch(table=name, limit=1).first()
        return row[0] if row else ""

    def write_note(self, name: str, text: str) -> None:
        self.replace(name, self._note_row(text))

    def _note_row(self, text: str) -> DataFrame:
        return self.spark.range(0, 1, 1, 1).select(lit(text).alias("note"))

    def expose(self, *names: str) -> None:
        """Register tables as temporary views so SQL queries can reference them by name."""
        for name in names:
            self.load(name).createOrReplaceTempView(name)

    def fetch(
        self,
        table: str | None = None,
        query: str | None = None,
        limit: int | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        """Read a table or run a SQL query over exposed tables, returning at most `limit` rows.

        Database reads use a single connection unless `split_by` names a partition column. The query then runs once
        per range of that column, so it must be deterministic, and row order is not preserved. If the database is
        allowed to spool the result, the query runs only once.
        """
        if (table is None) == (query is None):
            raise ValueError("give either a table name or query text")
        return self._fetch(table, query, limit, split_by)

    def _fetch(
        self,
        table: str | None,
        query: str | None,
        limit: int | None,
        split_by: str | None,
    ) -> DataFrame:
        df = self.spark.sql(query) if table is None else self.load(table)
        return df if limit is None else df.limit(limit)


class FolderStore(TableStore):
    """Tables stored as `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        *,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        writer = df.write.options(
            partitionOverwriteMode="static", compression=parquet_codec(self.spark)
        )
        writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return Files(self.spark).exists(self.path(name))

    def version(self, *names: str) -> str:
        return files_version(self.spark, list(map(self.path, names)))

    def note(self, name: str) -> str | None:
        fs = Files(self.spark)
        path = f"{self.folder}/{name}.txt"
        return fs.read_text(path) if fs.exists(path) else None

    def write_note(self, name: str, text: str) -> None:
        Files(self.spark).write_text(f"{self.folder}/{name}.txt", text)


class CatalogStore(TableStore):
    """Tables stored in the session catalog. Names may be database-qualified.

    If `buckets` is set, nodes and links are written to that many buckets by node ID, so downstream jobs can join them
    without a shuffle. If `folder` is set, tables are external and located at `<folder>/<name>.parquet`.
    """

    def __init__(
        self, spark: SparkSession, buckets: int | None = None, folder: str | None = None
    ):
        super().__init__(spark)
        self.buckets, self.folder = buckets, folder

    def load(self, name: str) -> DataFrame:
        return self.spark.table(name)

    def replace(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        writer = (
            bucketed_writer(df, key, self.buckets)
            if self.buckets and "node_id" in key
            else df.write
        )
        if self.folder:
            writer = writer.option(
                "path", Files(self.spark).qualified(f"{self.folder}/{name}.parquet")
            )
        writer.option("partitionOverwriteMode", "static").saveAsTable(
            name, mode="overwrite"
        )
        return self.load(name).select(df.columns)

    def bucketed_links(self, name: str) -> BucketedLinks | None:
        return BucketedLinks.of(self.load(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def expose(self, *names: str) -> None:
        """No-op: catalog tables can already be queried by name."""
