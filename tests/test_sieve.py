"""Tests that jobs avoid shuffling a large table when they need only a few of its rows."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.comparing import assert_same_rows, settings
from waymesh.operators.sieve import sparse_join
from waymesh.operators.topology import node_visits, node_visits_from_ways
from waymesh.operators.ways import validate_ways, way_links
from waymesh.sources.change_table import ChangeTable
from waymesh.sources.dataset import read_table
from waymesh.sources.scratch import stage

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total row count across its shuffle stages."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_with_nulls_duplicates_and_narrower_key_type(
    spark, how
):
    df = spark.range(3000).selectExpr("id", "int(nullif(id % 1000, 7)) AS key")
    lookup_df = spark.range(0, 1500, 7).selectExpr(
        "nullif(id % 700, 14) AS key", "id AS found"
    )
    with settings(spark, NO_BROADCAST):
        assert_same_rows(
            sparse_join(df, lookup_df, "key", how=how), df.join(lookup_df, "key", how)
        )


def test_non_broadcast_lookup_avoids_shuffling_base_table(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), {"id": "BIGINT"}, ["id"], found_by=["id"])
    table.create(spark.range(50_000))
    with settings(spark, NO_BROADCAST):
        matched_df = table.read(matching=spark.range(0, 50_000, 100))
        assert 0 < count_shuffled_rows(matched_df) < 5000
        assert_same_rows(matched_df, spark.range(0, 50_000, 100))


def test_node_visits_from_ways_requires_no_shuffle(spark, odd):
    validated_df = stage(validate_ways(read_table(spark, odd, "input_ways")))
    assert count_shuffled_rows(node_visits_from_ways(validated_df)) == 0
    assert_same_rows(
        node_visits_from_ways(validated_df), node_visits(way_links(validated_df))
    )
