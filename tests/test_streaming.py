"""Tests for streaming sinks under commit failures, duplicate delivery and out-of-order data."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import feeds, terms
from tests.brute_force.tables import ReferenceTables, validate_and_link_way
from tests.comparing import assert_same_rows, collect_rows, settings
from waymesh.session import run_concurrently
from waymesh.sources import change_table
from waymesh.sources.change_table import BUCKET_ROWS, ChangeTable
from waymesh.sources.dataset import read_table
from waymesh.streaming.monitoring import ActivityMonitor, ChangesetSink, ConflictSink
from waymesh.streaming.topology import EditLinkSink, LiveTopologySink, NodeTagSink


def run_stream_with_commit_failure(
    spark, data_dir, feed, sink, failing_table, input_dir
):
    """Stream a shuffled feed in three micro-batches, failing one table's commit in the second and then restarting."""
    feed_table = pq.read_table(f"{data_dir}/{feed}.parquet")
    shuffled_indexes = random.Random(1).sample(range(len(feed_table)), len(feed_table))
    input_dir.mkdir()
    for file_index in range(3):
        pq.write_table(
            feed_table.take(shuffled_indexes[file_index::3]),
            input_dir / f"{file_index}.parquet",
        )
    edits_df = (
        spark.readStream.schema(read_table(spark, data_dir, feed).schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )

    def fail_second_batch(batch_id, *args, **kwargs):
        if batch_id == 2:
            raise OSError("storage went away")
        ChangeTable.commit(failing_table, batch_id, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(failing_table, "commit", fail_second_batch)
        sink.start(edits_df, availableNow=True).awaitTermination()
    sink.start(edits_df, availableNow=True).awaitTermination()
    assert failing_table.last_batch == 3
    return failing_table.read()


def find_invalid_edits(tables):
    return [
        (edit.edit_id, reason)
        for edit in set(tables.way_edits)
        if edit.op != "delete" and (reason := validate_and_link_way(edit)[0])
    ]


def test_way_edit_sinks_recover_from_mid_batch_failure(spark, odd, tmp_path):
    def check_recovery(sink_class, table_name, reference_fn):
        sink = sink_class(spark, str(tmp_path / table_name))
        result_df = run_stream_with_commit_failure(
            spark,
            odd,
            "way_edits",
            sink,
            getattr(sink, table_name),
            tmp_path / f"{table_name}_inbox",
        )
        assert_same_rows(result_df.drop("tags"), reference_fn(ReferenceTables(odd)))
        if hasattr(sink, "quarantine"):
            assert_same_rows(
                sink.quarantine.read().select("edit_id", "reason"),
                find_invalid_edits(ReferenceTables(odd)),
            )

    run_concurrently(
        spark,
        lambda: check_recovery(EditLinkSink, "links", feeds.stream_edit_links),
        lambda: check_recovery(LiveTopologySink, "nodes", feeds.stream_live_topology),
        lambda: check_recovery(ActivityMonitor, "activity", feeds.stream_edit_activity),
        lambda: check_recovery(ChangesetSink, "changesets", feeds.stream_changesets),
        lambda: check_recovery(ConflictSink, "conflicts", feeds.stream_edit_conflicts),
    )


def test_node_tag_sink_recovers_from_failure_and_stores_unmatched_edits(
    spark, odd, tmp_path
):
    tables = ReferenceTables(odd)
    sink = NodeTagSink(spark, str(tmp_path), read_table(spark, odd, "stored_nodes"))
    tags_df = run_stream_with_commit_failure(
        spark, odd, "point_edits", sink, sink.tags, tmp_path / "inbox"
    )
    assert_same_rows(
        tags_df.where("tag_value IS NOT NULL").drop("edited_at"),
        feeds.stream_node_tags(tables),
    )
    unmatched_ids = {
        (edit.edit_id,)
        for edit in tables.point_edits
        if terms.point_key(edit.geom) not in tables.nodes
    }
    assert_same_rows(sink.misses.read().select("edit_id"), unmatched_ids)


def test_deduplicates_edits_with_bounded_state(spark, odd, tmp_path):
    sink = EditLinkSink(spark, str(tmp_path))
    edits_df = spark.readStream.schema(
        read_table(spark, odd, "way_edits").schema
    ).parquet(f"{odd}/way_edits*")
    sink.start(edits_df, forget_after="7 days", availableNow=True).awaitTermination()
    assert_same_rows(sink.links.read(), feeds.stream_edit_links(ReferenceTables(odd)))


def test_live_tables_match_full_rebuild_and_ignore_replayed_batch(spark, odd, tmp_path):
    tables = ReferenceTables(odd)
    sink = LiveTopologySink(spark, str(tmp_path))
    sink.load(
        read_table(spark, odd, "input_ways"), read_table(spark, odd, "input_points")
    )
    for batch_id in (1, 2):
        sink.apply(read_table(spark, odd, "way_edits"), batch_id)

    topology = sink.topology()
    rebuilt = feeds.rebuild_topology(
        tables.input_ways, tables.way_edits, tables.input_points
    )
    assert_same_rows(
        topology.ways.select("way_id", "geom"),
        [(way_id, row.geom) for way_id, row in rebuilt.sound.items()],
    )
    assert_same_rows(
        topology.links.select("way_id", "position", "node_id", "lon", "lat"),
        [link[:5] for link in rebuilt.links],
    )
    nodes = [
        (node_id, lon, lat, tags and terms.get_non_null_tags(tags))
        for node_id, lon, lat, tags in collect_rows(topology.nodes.replace("", "{}"))
    ]
    expected = [
        (
            node_id,
            node.lon,
            node.lat,
            rebuilt.node_tags(node_id)
            and terms.get_non_null_tags(rebuilt.node_tags(node_id)),
        )
        for node_id, node in rebuilt.nodes.items()
    ]
    assert_same_rows(nodes, expected)
    assert_same_rows(
        sink.quarantine.read().select("edit_id", "reason"), find_invalid_edits(tables)
    )
    assert all(
        len(pq.read_table(tmp_path / table / f"change-{2:010d}")) == 0
        for table in ("ways", "links", "nodes")
    )
    with pytest.raises(RuntimeError, match="another feed"):
        sink.start(spark.readStream.format("rate").load())


def test_change_table_replaces_rows_by_key_skips_replayed_batches_and_compacts(
    spark, tmp_path
):
    def make_df(values):
        return spark.sql(f"SELECT * FROM VALUES {values} AS rows(key, value)")

    table = ChangeTable(
        spark,
        str(tmp_path),
        {"key": "BIGINT", "value": "STRING"},
        ["key"],
        compact_after=3,
    )
    assert collect_rows(table.read()) == []
    table.create(make_df("(1, 'a'), (1, 'b'), (2, 'c'), (3, 'd')"))
    table.commit(1, make_df("(1, 'e')"), removed=make_df("(2, NULL)"))
    table.commit(1, make_df("(1, 'a repeat')"))
    table.commit(2, make_df("(2, 'f'), (2, 'g')"))
    table.commit(3, make_df("(4, 'h')"), removed=make_df("(1, NULL)"))
    table.commit(4, make_df("(3, 'i')"))
    assert (tmp_path / f"base-{3:010d}.committed").exists()
    assert_same_rows(table.read(before=2), [(1, "e"), (3, "d")])
    assert_same_rows(table.read(), [(2, "f"), (2, "g"), (3, "i"), (4, "h")])
    with pytest.raises(FileExistsError):
        table.create(make_df("(9, 'z')"))


def test_append_table_compacts_into_buckets_and_accepts_late_rows(spark, tmp_path):
    table = ChangeTable(
        spark, str(tmp_path), {"slot": "BIGINT"}, compact_after=2, found_by=["slot"]
    )
    with settings(spark, {BUCKET_ROWS: 10}):
        for batch_id, (start, end) in enumerate([(0, 50), (50, 100), (7, 8)], 1):
            table.commit(batch_id, spark.range(start, end).toDF("slot"))
    matched_df = table.read(matching=spark.sql("SELECT 7 AS slot"))
    assert sum("/base-" in path for path in matched_df.inputFiles()) == 1
    assert collect_rows(matched_df) == [(7,), (7,)] and table.read().count() == 101


@pytest.mark.parametrize("key", [["key"], []])
def test_compaction_merges_small_batches_and_defers_rewriting_a_large_base(
    spark, tmp_path, key
):
    def make_df(batch_id, start, end):
        return spark.range(start, end, 1, 1).selectExpr(
            "id AS key", f"xxhash64(id, {batch_id}) AS value"
        )

    def list_committed_batches(prefix):
        return [
            int(path.stem.removeprefix(f"{prefix}-"))
            for path in sorted(tmp_path.glob(f"{prefix}-*.committed"))
        ]

    table = ChangeTable(
        spark, str(tmp_path), {"key": "BIGINT", "value": "BIGINT"}, key, compact_after=3
    )
    table.create(make_df(0, 0, 20_000))
    snapshots = [collect_rows(make_df(0, 0, 20_000))]
    for batch_id, (start, end) in enumerate(
        [(0, 3), (2, 5), (100, 102), (4, 6), (7, 9), (1, 2), (10, 15_000)], 1
    ):
        added_rows = collect_rows(make_df(batch_id, start, end))
        deleted_key = 100 + batch_id
        table.commit(
            batch_id,
            make_df(batch_id, start, end),
            removed=make_df(batch_id, deleted_key, deleted_key + 1) if key else None,
        )
        changed_keys = {deleted_key, *range(start, end)} if key else ()
        snapshots.append(
            [row for row in snapshots[-1] if row[0] not in changed_keys] + added_rows
        )
    assert (list_committed_batches("merged"), list_committed_batches("base")) == (
        [3, 5],
        [0, 7],
    )
    assert pq.read_table(tmp_path / f"merged-{5:010d}").num_rows < 20
    for batch_id in (2, 3, 5, 6, 7):
        assert sorted(collect_rows(table.read(before=batch_id + 1))) == sorted(
            snapshots[batch_id]
        )


def test_single_way_edit_scans_a_small_fraction_of_files(
    spark, small, tmp_path, monkeypatch
):
    tables = ReferenceTables(small)
    sink = LiveTopologySink(spark, str(tmp_path))
    scanned_files = set()
    original_scan = ChangeTable._scan
    with settings(spark, {BUCKET_ROWS: 20}):
        sink.load(read_table(spark, small, "input_ways"))
    edit = next(
        edit
        for edit in tables.way_edits
        if edit.op == "update" and edit.osm_id in tables.built.by_way
    )

    def scan_spy(table, paths, schema):
        scanned_files.update((df := original_scan(table, paths, schema)).inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(ChangeTable, "_scan", scan_spy)
        sink.apply(
            read_table(spark, small, "way_edits").where(f"edit_id = {edit.edit_id}"), 1
        )
    assert (
        0 < len(scanned_files) < 0.2 * len(list(tmp_path.glob("*/base-*/**/*.parquet")))
    )
    rebuilt = feeds.rebuild_topology(tables.input_ways, [edit])
    link_counts = [(node_id, len(links)) for node_id, links in rebuilt.by_node.items()]
    assert_same_rows(sink.nodes.read().select("node_id", "link_count"), link_counts)


def count_scanned_rows(df):
    """Return the total number of rows output by the Parquet scans of an already collected DataFrame."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if scan.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_sparse_key_lookup_scans_a_small_fraction_of_a_large_table(
    spark, tmp_path, monkeypatch
):
    num_rows, step = 3_000_000, 6007
    table = ChangeTable(
        spark,
        str(tmp_path),
        {"key": "BIGINT", "value": "BIGINT"},
        ["key"],
        found_by=["key"],
    )
    table.create(spark.range(num_rows).selectExpr("id AS key", "3 * id AS value"))
    keys_df = spark.range(0, num_rows, step).toDF("key")
    expected = [(key, 3 * key) for key in range(0, num_rows, step)]
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        matched_df = table.read(matching=keys_df)
        assert_same_rows(matched_df.collect(), expected)
    assert len(expected) == 500 and 0 < count_scanned_rows(matched_df) < 0.1 * num_rows
    monkeypatch.setattr(change_table, "_MOST_PUSHED_SLOTS", 2)
    assert_same_rows(
        table.read(matching=keys_df.where(f"key < {3 * step}")), expected[:3]
    )
