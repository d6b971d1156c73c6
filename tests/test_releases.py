"""Tests for atomic multi-table releases: failures, snapshot isolation, concurrent writers and rollback."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows, collect_rows, settings
from tests.test_conversion import POINTS, WAYS
from tests.test_sieve import NO_BROADCAST, count_shuffled_rows
from waymesh.__main__ import build_parser, run
from waymesh.plans.editing import publish_edited_topology
from waymesh.session import run_concurrently
from waymesh.sources.files import Files
from waymesh.sources.releases import ReleaseStore, row_changes


@pytest.fixture
def store(spark, tmp_path):
    return ReleaseStore(spark, tmp_path / "with space")


def publish(store, **sizes):
    with store.replacing("status") as transaction:
        for name, size in sizes.items():
            transaction.write(name, store.spark.range(0, size, 1, 1))


def get_table_row_counts(store):
    return {name: store.load(name).count() for name in store.current.tables}


def test_uncommitted_and_failed_writes_are_not_visible(spark, store):
    publish(store, a=1, b=2)
    with pytest.raises(PySparkException), store.replacing("status") as transaction:
        transaction.write("a", spark.range(10))
        assert get_table_row_counts(store) == {"a": 1, "b": 2}
        transaction.write(
            "b", spark.range(10).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
        )
    assert (
        get_table_row_counts(store) == {"a": 1, "b": 2}
        and store.note("status") == "complete"
    )


def test_failed_rename_publishes_nothing(store, monkeypatch):
    def fail_move(*args):
        raise OSError("the store is out of reach")

    publish(store, a=1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Files, "move", fail_move)
        publish(store, a=2)
    assert get_table_row_counts(store) == {"a": 1}
    publish(store, a=3)
    assert (store.current.number, get_table_row_counts(store)) == (2, {"a": 3})


def test_reads_are_snapshot_isolated_and_source_table_can_be_overwritten(store):
    publish(store, a=3, b=4)
    original_df = store.load("a")
    with store.snapshot() as snapshot:
        store.replace("a", original_df.where("id > 0"))
        publish(store, b=0)
        assert (
            original_df.count(),
            get_table_row_counts(snapshot),
            get_table_row_counts(store),
        ) == (3, {"a": 3, "b": 4}, {"a": 2, "b": 0})
        with pytest.raises(PermissionError):
            snapshot.replace("a", original_df)


def test_conflicting_commit_is_retried_on_latest_release(store, monkeypatch):
    def move_after_concurrent_commit(files, source, target):
        monkeypatch.undo()
        publish(store, rival=1, shared=1)
        files.move(source, target)

    monkeypatch.setattr(Files, "move", move_after_concurrent_commit)
    publish(store, own=2, shared=2)
    assert get_table_row_counts(store.as_of(1)) == {"rival": 1, "shared": 1}
    assert get_table_row_counts(store) == {"rival": 1, "own": 2, "shared": 2}


def test_concurrent_writers_lose_no_tables(spark, store):
    sizes = {f"table_{size}": size for size in range(8)}
    run_concurrently(
        spark,
        *(partial(publish, store, **{name: size}) for name, size in sizes.items()),
    )
    assert get_table_row_counts(store) == sizes and [
        release.number for release in store.history()
    ] == list(range(1, 9))


def test_restore_is_zero_copy_and_protects_restored_paths_from_expiry(store):
    publish(store, a=1, b=1)
    publish(store, a=2, c=2)
    assert (
        store.superseded() == [store.as_of(1).path("a")]
        and store.superseded(keep_last=2) == []
    )
    assert store.restore(1).tables == store.as_of(1).current.tables
    assert get_table_row_counts(store) == {"a": 1, "b": 1}
    assert store.superseded() == [store.as_of(2).path(name) for name in "ac"]
    with pytest.raises(LookupError, match="no table c"):
        store.load("c")
    with pytest.raises(LookupError, match="no release 9"):
        store.restore(9)


def test_changes_handle_nulls_and_added_columns_and_skip_unchanged_tables(spark, store):
    store.replace(
        "t",
        spark.sql(
            "SELECT * FROM VALUES (1, 'a'), (2, NULL), (3, NULL), (4, 'd'), (5, NULL) AS t(k, v)"
        ),
    )
    new_values = (
        "(1, 'a', NULL), (2, NULL, NULL), (3, '', NULL), (4, 'd', 0), (6, NULL, NULL)"
    )
    store.replace(
        "t", spark.sql(f"SELECT * FROM VALUES {new_values} AS t(k, v, extra)")
    )
    assert_same_rows(
        store.changes("t", ["k"], since=1),
        [(3, "changed"), (4, "changed"), (5, "removed"), (6, "added")],
    )
    publish(store, other=2)
    assert_same_rows(
        store.changes("other", ["id"], since=2), [(0, "added"), (1, "added")]
    )
    assert store.changes("t", ["k"], since=2).inputFiles() == []


def test_publishing_edits_is_idempotent(spark, odd, tmp_path):
    assert collect_rows(publish_edited_topology(spark, odd, str(tmp_path))) != []
    assert collect_rows(publish_edited_topology(spark, odd, str(tmp_path))) == []


def test_cli_queries_lists_and_restores_releases(spark, store, tmp_path):
    def run_cli(*args):
        return run(spark, build_parser().parse_args(args))

    publish(store, a=3, b=1)
    publish(store, a=5)
    query_args = "query", "-d", f"releases:{store.folder}", "--table", "a", "-o"
    assert run_cli(*query_args, str(tmp_path / "latest")).startswith("5 rows")
    assert run_cli(*query_args, str(tmp_path / "first"), "--release", "1").startswith(
        "3 rows"
    )
    *release_lines, expiry_line = run_cli(
        "releases", store.folder, "--restore", "1", "--keep-last", "1"
    ).splitlines()
    assert [line.split(" ", 2)[::2] for line in release_lines] == [
        ["1", "a, b"],
        ["2", "a"],
        ["3", "a"],
    ]
    assert expiry_line == f"may expire: {store.as_of(2).path('a')}"


def test_row_changes_avoids_shuffling_unchanged_rows_and_detects_swapped_nulls(spark):
    base_df = spark.range(50_000)
    key_exprs = ("id div 100 AS way_id", "id % 100 AS position")
    old_df = base_df.where("id != 101").selectExpr(
        *key_exprs, "1 AS a", "int(NULL) AS b", "array(1, NULL) AS c"
    )
    new_df = base_df.where("id != 202").selectExpr(
        *key_exprs,
        "if(id = 303, NULL, 1) AS a",
        "if(id = 303, 1, NULL) AS b",
        "if(id = 404, array(NULL, 1), array(1, NULL)) AS c",
    )
    with settings(spark, NO_BROADCAST):
        changes_df = row_changes(old_df, new_df, ["way_id", "position"])
        assert 0 < count_shuffled_rows(changes_df) < 10_000
        assert_same_rows(
            changes_df,
            [(1, 1, "added"), (2, 2, "removed"), (3, 3, "changed"), (4, 4, "changed")],
        )
