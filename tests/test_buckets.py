"""Tests for node and link tables bucketed by node."""

import re

import pytest
from pyspark.sql.functions import col, count, count_if, input_file_name, regexp_extract

from tests.brute_force import raw
from tests.comparing import assert_same_rows, settings
from waymesh.operators.network import Network
from waymesh.plans.building import TEXT_CONFIG
from waymesh.session import HOT_KEY_ROWS
from waymesh.sources import buckets
from waymesh.sources.stores import CatalogStore
from waymesh.sources.topology_tables import (
    Topology,
    TopologyNames,
    read_topology,
    write_topology,
)

TABLE_NAMES = TopologyNames("bucketed_ways", "bucketed_nodes", "bucketed_links")
NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    HOT_KEY_ROWS: 1000,
}
NODE_SHUFFLE_PATTERN = re.compile(r"Exchange hashpartitioning\([^)]*(node_id|home)")


@pytest.fixture(scope="module")
def plain(spark):
    """Build a skewed, unbucketed topology: half of the links reference node 0, and a tenth a missing node."""
    node_id_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN -5 ELSE id % 7001 END AS node_id"
    return Topology(
        spark.range(4000).selectExpr("id AS way_id", "'{}' AS tags"),
        spark.range(6000).selectExpr(
            "id AS node_id",
            "nullif(id % 90, 7) / 1 AS lon",
            "1D AS lat",
            "'{}' AS tags",
        ),
        spark.range(40_000).selectExpr(
            "id div 10 AS way_id", node_id_expr, "int(id % 10) AS position"
        ),
    )


@pytest.fixture(scope="module")
def store(spark, plain, tmp_path_factory):
    store = CatalogStore(
        spark, buckets=5, folder=str(tmp_path_factory.mktemp("buckets"))
    )
    with settings(spark, NO_BROADCAST_OR_AQE):
        write_topology(store, plain, TABLE_NAMES)
    return store


def test_hot_nodes_are_spread_over_all_buckets(store):
    bucket = regexp_extract(input_file_name(), r"_(\d+)\.c000", 1).alias("bucket")
    links_df = store.load(TABLE_NAMES.links).select(bucket, "node_id")
    sizes = (
        links_df.groupBy("bucket")
        .agg(count("*"), count_if(col("node_id") == 0))
        .collect()
    )
    assert len(sizes) == 5 and all(
        7000 < size < 9000 and 3500 < hot_key_rows < 4500
        for _, size, hot_key_rows in sizes
    )


@pytest.mark.parametrize("broadcast_nodes", [buckets._BROADCAST_NODES, 1])
def test_bucketed_join_matches_shuffle_join(
    spark, store, plain, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(buckets, "_BROADCAST_NODES", broadcast_nodes)
    bucketed = Network(read_topology(store, TABLE_NAMES))
    shuffled = Network(plain)
    with settings(spark, NO_BROADCAST_OR_AQE):
        assert_same_rows(bucketed.resolved_links(), shuffled.resolved_links())
        assert_same_rows(bucketed.placed_links(), shuffled.placed_links())
