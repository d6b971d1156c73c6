"""A folder-backed table store with atomic, versioned releases.

Tables are written to new, immutable folders. A release is a manifest that maps each table to its folder and is
committed with a single rename. Readers therefore see all of a run's tables or none, a failed run changes nothing, and
publishing never moves or copies table data.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from waymesh.functions.frames import union_all
from waymesh.operators.sieve import prefilter_by_keys
from waymesh.sources.files import Files, WorkFolder
from waymesh.sources.stores import COMPLETE, FolderStore, Replacement

_MANIFEST_FILE = "release.json"


@dataclass(frozen=True)
class Release:
    """A release manifest: table paths relative to the store, plus the notes published with them. Release 0 is empty."""

    number: int = 0
    published_at: str = ""
    tables: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


class ReleaseStore(FolderStore):
    """A store that serves a folder's latest release, or a read-only view of the `pinned` release.

    Concurrent writers are safe where folder renames are atomic, such as HDFS or a shared mount; object stores support
    one writer at a time. Older releases stay readable. `superseded` lists the folders an external cleanup may expire.
    """

    def __init__(self, spark: SparkSession, folder: str, pinned: Release | None = None):
        super().__init__(spark, folder)
        self._files, self._pinned = Files(spark), pinned

    def _release_folder(self, number: int) -> str:
        return f"{self.folder}/releases/{number:010d}"

    def _numbers(self) -> list[int]:
        return [
            int(child.name)
            for child in self._files.children(f"{self.folder}/releases")
            if child.name.isdigit()
        ]

    def _release(self, number: int) -> Release:
        path = f"{self._release_folder(number)}/{_MANIFEST_FILE}"
        if number and not self._files.exists(path):
            raise LookupError(f"{self.folder} has no release {number}")
        return (
            Release(**json.loads(self._files.read_text(path))) if number else Release()
        )

    @property
    def current(self) -> Release:
        return self._pinned or self._release(max(self._numbers(), default=0))

    def history(self) -> list[Release]:
        """Return all releases, oldest first."""
        return list(map(self._release, self._numbers()))

    def as_of(self, number: int) -> "ReleaseStore":
        """Return a read-only view of the store at the given release (time travel)."""
        return ReleaseStore(self.spark, self.folder, self._release(number))

    @contextmanager
    def snapshot(self) -> Iterator["ReleaseStore"]:
        yield ReleaseStore(self.spark, self.folder, self.current)

    def path(self, name: str) -> str:
        release = self.current
        if name not in release.tables:
            raise LookupError(
                f"release {release.number} of {self.folder} has no table {name}"
            )
        return f"{self.folder}/{release.tables[name]}"

    def exists(self, name: str) -> bool:
        return name in self.current.tables

    def version(self, *names: str) -> str:
        """Build a version string from the table paths. Table folders are immutable, so no file listing is needed."""
        table_paths = self.current.tables
        return " ".join(table_paths[name] for name in names)

    def note(self, name: str) -> str | None:
        return self.current.notes.get(name) or super().note(name)

    def replace(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        with self.replacing() as replacement:
            replacement.write(name, df, key)
        return replacement.tables[name]

    @contextmanager
    def replacing(self, status_note: str | None = None) -> Iterator[Replacement]:
        """Publish the tables written in this context as one release, carrying over all other tables unchanged.

        On failure, the written data is deleted. A killed process leaves an orphaned folder that no release references.
        """
        self._require_writable()
        run_dir = WorkFolder(self.spark, f"{self.folder}/tables", "run")
        run_store = FolderStore(self.spark, run_dir.path)
        replacement = Replacement(run_store.replace)
        try:
            yield replacement
        except BaseException:
            run_dir.remove()
            raise
        root = self._files.qualified(self.folder)
        table_paths = {
            name: run_store.path(name).removeprefix(f"{root}/")
            for name in replacement.tables
        }
        notes = {status_note: COMPLETE} if status_note else {}
        self._publish(
            lambda latest: (latest.tables | table_paths, latest.notes | notes)
        )

    def restore(self, number: int) -> Release:
        """Republish an earlier release's tables as a new release, without copying data."""
        self._require_writable()
        source = self._release(number)
        if expired := [
            name
            for name, path in source.tables.items()
            if not self._files.exists(f"{self.folder}/{path}")
        ]:
            raise FileNotFoundError(
                f"release {number} cannot be restored: {', '.join(expired)} expired"
            )
        return self._publish(lambda latest: (source.tables, source.notes))

    def superseded(self, keep_last: int = 1) -> list[str]:
        """List table folders used only by releases before the last `keep_last`. Never includes in-progress writes."""
        if keep_last < 1:
            raise ValueError("the latest release must be kept")
        paths_by_release = [set(release.tables.values()) for release in self.history()]
        unused_paths = (
            set()
            .union(*paths_by_release[:-keep_last])
            .difference(*paths_by_release[-keep_last:])
        )
        return [f"{self.folder}/{path}" for path in sorted(unused_paths)]

    def changes(self, name: str, key: Sequence[str], since: int) -> DataFrame:
        """Return the `key` and `change` type of each row `added`, `removed` or `changed` after release `since`.

        The key must be unique and non-null. The table is not scanned if both releases reference the same version.
        """
        with self.snapshot() as new_store:
            old_store = self.as_of(since)
            new_df = new_store.load(name)
            if not old_store.exists(name):
                return row_changes(new_df.limit(0), new_df, key)
            changes_df = row_changes(old_store.load(name), new_df, key)
            return (
                changes_df.limit(0)
                if old_store.version(name) == new_store.version(name)
                else changes_df
            )

    def _require_writable(self) -> None:
        if self._pinned:
            raise PermissionError(
                f"release {self._pinned.number} of {self.folder} can only be read"
            )

    def _publish(
        self, build_contents: Callable[[Release], tuple[dict, dict]]
    ) -> Release:
        """Commit the next release with optimistic concurrency, retrying on top of the latest release on conflict."""
        while True:
            base = self.current
            release = Release(
                base.number + 1,
                datetime.now(UTC).isoformat(timespec="seconds"),
                *build_contents(base),
            )
            with WorkFolder(
                self.spark, f"{self.folder}/releases", "_draft"
            ) as staging_dir:
                staging_dir.write_text(
                    f"{staging_dir.path}/{_MANIFEST_FILE}",
                    json.dumps(asdict(release), indent=2),
                )
                if not staging_dir.exists(
                    target := self._release_folder(release.number)
                ):
                    staging_dir.move(staging_dir.path, target)
            if self._release(release.number) == release:
                return release


def row_changes(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `key` and `change` type of each row that differs. A column missing on one side is treated as null.

    Rows are first compared by 64-bit hash, aggregated by the first key column, so that full rows are shuffled only
    for the groups that changed.
    """
    candidate_keys = _find_digest_mismatches(old_df, new_df, key)

    def prepare_join_side(df: DataFrame, other_df: DataFrame, alias: str) -> DataFrame:
        aligned_df = prefilter_by_keys(df, candidate_keys).unionByName(
            other_df.limit(0), allowMissingColumns=True
        )
        return aligned_df.select(
            *key, struct(*sorted(set(aligned_df.columns) - set(key))).alias(alias)
        )

    joined_df = prepare_join_side(old_df, new_df, "earlier_row").join(
        prepare_join_side(new_df, old_df, "later_row"), list(key), "full"
    )
    change_sql = "CASE WHEN earlier_row IS NULL THEN 'added' WHEN later_row IS NULL THEN 'removed' ELSE 'changed' END"
    return joined_df.where("NOT earlier_row <=> later_row").select(
        *key, expr(change_sql).alias("change")
    )


def _find_digest_mismatches(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the values of the first key column whose row hash sums differ between sides, or that have a null key."""
    df = union_all(
        old_df.withColumn("row_sign", lit(-1)), new_df.withColumn("row_sign", lit(1))
    )
    dtypes = dict(df.drop("row_sign").dtypes)
    # Spark's hash ignores nulls and the boundaries of nested values, so also hash null flags and nested values as JSON.
    nested_json = (to_json(name) for name, dtype in dtypes.items() if "<" in dtype)
    digest = xxhash64(*dtypes, *map(isnull, dtypes), *nested_json)
    df = df.select(*key, "row_sign", digest.alias("row_digest"))
    comparison_df = df.groupBy(key[0]).agg(
        expr("sum(row_sign * CAST(row_digest AS DECIMAL(19))) != 0 AS is_unequal"),
        bool_or(array_contains(array(*map(isnull, key)), True)).alias("lacks_key"),
    )
    return comparison_df.where("is_unequal OR lacks_key").select(key[0])
