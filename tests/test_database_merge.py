"""Tests for merging into an embedded Derby database. PostGIS is tested through its generated SQL statements."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, parse_osm_file, collect_rows
from waymesh.__main__ import open_store, build_parser, run
from waymesh.plans import building
from waymesh.sources.database_merge import MergingStore, changed_keys

NODES = "node_id BIGINT, lon DOUBLE, tags STRING"
KEY = ["node_id"]


@pytest.fixture
def store(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return MergingStore(
        spark, f"jdbc:derby:memory:{uuid4().hex};create=true", connections=2
    )


def get_merge_history(store, table_name):
    return sorted(
        collect_rows(
            store.history(table_name).select("revision", "added", "changed", "removed")
        )
    )


def test_changed_keys_distinguishes_nulls_by_column_and_detects_duplicate_keys(spark):
    target = [
        (1, "a", None),
        (2, "a", None),
        (3, "", ""),
        (4, "a", "b"),
        (5, "a", "b"),
        (5, "a", "b"),
        (7, "a", "bc"),
    ]
    source = [
        (1, "a", None),
        (2, None, "a"),
        (3, "", None),
        (5, "a", "b"),
        (6, None, None),
        (7, "ab", "c"),
    ]
    target, source = (
        spark.createDataFrame(rows, "id INT, one STRING, other STRING")
        for rows in (target, source)
    )
    expected = [
        (4, "removed"),
        (6, "added"),
        *((key, "changed") for key in (2, 3, 5, 7)),
    ]
    assert_same_rows(
        changed_keys(target.withColumn("own", lit(1)), source, ["id"]), expected
    )


def test_cli_merges_second_conversion(spark, store, tmp_path):
    (tmp_path / "config.json").write_text(building.TEXT_CONFIG)
    (tmp_path / "input_points.copy").write_text('POINT(2 48)\t{"a": "b"}\n')
    command = ["convert", "-c", f"{tmp_path}/config.json", "-d", f"dumps:{tmp_path}"]
    for endpoint in ("3 2", "4 2"):
        (tmp_path / "input_ways.copy").write_text(
            f"1\tu\tLINESTRING(2 48,3 1)\t\\N\n2\tu\tLINESTRING(2 48,{endpoint})\t\\N"
        )
        run(
            spark,
            build_parser().parse_args(
                [*command, "-t", store.url, "--merge", "-o", f"{tmp_path}/merged.osm"]
            ),
        )
    run(
        spark,
        build_parser().parse_args(
            [*command, "-t", f"{tmp_path}/fresh", "-o", f"{tmp_path}/fresh.osm"]
        ),
    )
    assert (
        parse_osm_file(tmp_path / "merged.osm")[1]
        == parse_osm_file(tmp_path / "fresh.osm")[1]
    )
    histories = [
        get_merge_history(store, f"topo_{kind}") for kind in ("ways", "nodes", "links")
    ]
    assert histories == [[(1, 0, 1, 0)], [(1, 1, 0, 1)], [(1, 1, 0, 1)]]
    with pytest.raises(ValueError, match="no database"):
        open_store(spark, str(tmp_path), merge=True)
