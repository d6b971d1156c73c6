"""Incrementally update database tables in place by writing only the rows that changed."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, isnull, lit, xxhash64

from waymesh.functions.frames import union_all
from waymesh.sources.database import DatabaseStore, Prepared, Transaction
from waymesh.sources.dialects import literal, schema_and_table
from waymesh.sources.scratch import stage, stage_measured

_CHANGES = "added", "changed", "removed"
_LOG_COLUMNS = """"table_name" VARCHAR(400) NOT NULL, "revision" BIGINT NOT NULL,
    "added" BIGINT, "changed" BIGINT, "removed" BIGINT, "merged_at" TIMESTAMP, PRIMARY KEY ("table_name", "revision")"""


class MergeConflict(RuntimeError):
    """Raised when a table was modified after the merge computed its diff. No changes were applied; retry the merge."""


class _StagedChanges(NamedTuple):
    """Changes in the `staging` table that advance table `name` from `revision`. `size` is the expected row count."""

    name: str
    staging: str
    columns: Sequence[str]
    key: Sequence[str]
    revision: int
    size: int
    counts: dict[str, int]


def changed_keys(
    stored_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ in the columns of `new_df`, with their `change`: added, changed or removed.

    Only keys and 64-bit row hashes are shuffled. A key that is duplicated on either side counts as changed.
    """
    row_hash = xxhash64(*new_df.columns, *map(isnull, new_df.columns)).alias("digest")
    hashed_dfs = (
        df.select(*key, row_hash, lit(is_new).alias("is_new"))
        for df, is_new in ((stored_df, 0), (new_df, 1))
    )
    agg_exprs = (
        "sum(1 - is_new) AS n_stored",
        "sum(is_new) AS n_new",
        "min(digest) = max(digest) AS is_equal",
    )
    compared_df = union_all(*hashed_dfs).groupBy(*key).agg(*map(expr, agg_exprs))
    change_expr = "CASE WHEN n_stored = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change"
    return compared_df.where(
        "NOT (is_equal AND n_stored = 1 AND n_new = 1)"
    ).selectExpr(*key, change_expr)


class MergingStore(DatabaseStore):
    """A database store that merges into existing tables, preserving their views, grants, triggers and indexes.

    Spark diffs the new rows against a snapshot of the table and loads only the changes into a staging table. The
    changes to all tables are applied in one transaction. Updates are a delete followed by an insert, so any extra
    columns in the target table are reset to their defaults for those rows. Values that the database normalizes, such
    as WKT and most JSON stored in native types, are rewritten on every merge.

    Falls back to a full table swap if the table is new, has no key, or is missing a column. Each merge is recorded in
    the `merge_log` table of the same schema. A merge fails if a concurrent merge commits first or if the resulting row
    count is unexpected. Concurrent updates by other writers are preserved, as if they had happened after the merge.
    """

    def history(self, name: str) -> DataFrame:
        """Return a table's merge log: `merged_at` and the `added`, `changed` and `removed` counts per `revision`."""
        return self.fetch(
            query=f'SELECT * FROM {_merge_log_name(name)} WHERE "table_name" = {literal(name)}'
        )

    def _prepare(
        self, name: str, staging_table: str, df: DataFrame, key: Sequence[str]
    ) -> Prepared:
        if not (
            key
            and self.exists(name)
            and set(df.columns) <= set(self.fetch(name, limit=0).columns)
        ):
            return super()._prepare(name, staging_table, df, key)
        df = stage(df)
        with self.transaction() as transaction:
            revision = self._revision(transaction, name)
        count_exprs = {change: count_if(col("change") == change) for change in _CHANGES}
        changes_df, counts = stage_measured(
            changed_keys(self.fetch(name), df, key), **count_exprs
        )

        changes_df = changes_df.select(
            *key, (col("change") == "removed").alias("is_removed")
        )
        upserts_df = df.join(changes_df.where("NOT is_removed"), list(key))
        self._fill(
            staging_table, union_all(upserts_df, changes_df.where("is_removed")), key
        )
        changes = _StagedChanges(
            name, staging_table, df.columns, key, revision, df.count(), counts
        )
        return Prepared(df, partial(self._apply, changes))

    def _revision(self, transaction: Transaction, name: str) -> int:
        if not transaction.ask(self.dialect.table_test(_merge_log_name(name))):
            return 0
        query = f'SELECT COALESCE(MAX("revision"), 0) FROM {_merge_log_name(name)} WHERE "table_name" = {literal(name)}'
        return int(transaction.ask(query)[0][0])

    def _apply(self, changes: _StagedChanges, transaction: Transaction) -> None:
        """Apply staged changes. If two merges pass the revision check at once, the log's primary key rejects one."""
        name = changes.name
        merge_log = _merge_log_name(changes.name)
        if not transaction.ask(self.dialect.table_test(merge_log)):
            transaction.execute(f"CREATE TABLE {merge_log} ({_LOG_COLUMNS})")
        if self._revision(transaction, name) != changes.revision:
            raise MergeConflict(
                f"another run has merged into {name} since revision {changes.revision}"
            )
        log_entry = (
            literal(name),
            changes.revision + 1,
            *map(changes.counts.get, _CHANGES),
            "CURRENT_TIMESTAMP",
        )
        transaction.execute(
            f"INSERT INTO {merge_log} VALUES ({', '.join(map(str, log_entry))})",
            *self.dialect.patch_statements(
                name, changes.staging, changes.columns, changes.key
            ),
            f"DROP TABLE {changes.staging}",
        )
        if (
            row_count := int(transaction.ask(f"SELECT COUNT(*) FROM {name}")[0][0])
        ) != changes.size:
            raise MergeConflict(
                f"{name} would hold {row_count} rows instead of {changes.size}"
            )


def _merge_log_name(name: str) -> str:
    return f"{schema_and_table(name)[0]}merge_log"
