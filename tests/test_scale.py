"""Tests for scalability on large, skewed tables and for safe execution on a cluster."""

import math
import random
from itertools import pairwise
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.comparing import (
    assert_job_matches_reference,
    assert_same_rows,
    get_executed_plan,
    settings,
)
from tests.odd_tables import write_edge_case_tables, format_coordinates, write_tables
from waymesh.functions.frames import estimated_bytes
from waymesh.operators import partitioning
from waymesh.operators import routing as routing_operators
from waymesh.operators.neighbours import count_neighbours
from waymesh.operators.ordering import with_window_columns
from waymesh.operators.skew import hot_keys, join_many_to_many, salted_join
from waymesh.operators.topology import connect
from waymesh.operators.ways import deduplicate_ways
from waymesh.plans import connectivity, input_quality, network_quality, routing
from waymesh.session import HOT_KEY_ROWS, block_edges, run_concurrently
from waymesh.sources.dataset import read_table
from waymesh.sources.scratch import (
    GrowingStage,
    releasing_scratch,
    scratch_folder,
    stage,
    temporary_stages,
)

NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    HOT_KEY_ROWS: 1000,
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return stage(
        spark.range(40_000).selectExpr(
            "if(id % 2 = 0, 0, id % 997) AS key", "id", "nullif(id % 5, 0) AS value"
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(0, 997, 2).selectExpr("id AS key", "id * 7 AS found")
    with settings(spark, NO_BROADCAST_OR_AQE):
        assert list(hot_keys(skewed, "key").listed.values()) == [[0]]
        joined_df = salted_join(skewed, lookup_df, "key", how=how)
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 10_000
        )
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_detects_hot_key_in_highly_compressed_data(spark):
    df = stage(spark.range(5_000_000).selectExpr("0L AS key"))
    assert estimated_bytes(df) < 100_000
    assert list(hot_keys(df, "key").listed.values()) == [[0]]


def test_salted_join_distributes_many_hot_keys(spark):
    df = stage(
        spark.range(61_000).selectExpr("if(id < 60000, id % 1500, id) AS key", "id")
    )
    lookup_df = spark.range(0, 61_000, 2).selectExpr("id AS key", "id * 7 AS found")
    with settings(spark, NO_BROADCAST_OR_AQE | {HOT_KEY_ROWS: 10}):
        joined_df = salted_join(df, lookup_df, "key", how="left")
        partition_counts_df = (
            joined_df.select("key", spark_partition_id())
            .distinct()
            .groupBy("key")
            .count()
        )
        assert partition_counts_df.where("count > 1").count() == 1500
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("hot_on_the_right", [1, 2])
def test_many_to_many_join_handles_skew_on_either_side(crowded, hot_on_the_right):
    left_df = crowded.range(60).selectExpr(
        "if(id < 30, 1, id % 20) AS key", "id AS left_id"
    )
    right_df = crowded.range(60).selectExpr(
        f"if(id < 30, {hot_on_the_right}, id % 20) AS key", "id AS right_id"
    )
    assert_same_rows(
        join_many_to_many(left_df, right_df, "key"), left_df.join(right_df, "key")
    )


def test_split_window_matches_regular_window(spark, skewed):
    columns = {
        "running": {"rank": "1", "so_far": "id % 3"},
        "totals": {"size": "1"},
        "previous": {"before": "value"},
        "following": {"after": "value"},
    }
    with settings(spark, NO_BROADCAST_OR_AQE):
        assert_same_rows(
            *(
                with_window_columns(skewed, "key", ["id"], split=split, **columns)
                for split in (True, False)
            )
        )


def test_text_geometries_are_decoded_once_in_the_jvm_and_shuffled_twice(spark, small):
    plan = get_executed_plan(connect(read_table(spark, small, "input_ways")).nodes)
    assert "Python" not in plan and "Arrow" not in plan
    assert (
        plan.count("Exchange "),
        plan.count("from_json("),
        plan.count("forall("),
    ) == (2, 1, 1)


def test_deduplicate_ways_preaggregates_only_hot_ids(spark, small):
    pre_shuffle_plan = get_executed_plan(
        deduplicate_ways(read_table(spark, small, "input_ways"))
    ).split("Exchange ")[1]
    assert "Aggregate" not in pre_shuffle_plan
    osm_id_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS osm_id"
    ways_df = spark.range(30_000).selectExpr(
        osm_id_expr, "'u' AS arc_uuid", "'g' AS geom", "'' AS tags"
    )
    with settings(spark, {HOT_KEY_ROWS: 1000}):
        duplicates_df = deduplicate_ways(
            ways_df.union(ways_df.where("osm_id = 5").replace("g", "h"))
        ).where("copies > 1")
    expected = [(1, 10_000, False), (None, 10_000, False), (5, 2, True)]
    assert_same_rows(duplicates_df.select("way_id", "copies", "clash"), expected)


def test_network_jobs_prune_unused_columns(spark, small):
    plan = get_executed_plan(network_quality.node_degrees(spark, small))
    assert "geom" not in plan and "arc_uuid" not in plan
    assert "PushedFilters: [IsNotNull(lon)" in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_proximity_jobs_work_across_antimeridian(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, seed=5, size=64, lon=180.0, lat=80.0)
    jobs = (
        input_quality.nearest_node_for_points,
        network_quality.near_miss_dead_ends,
        network_quality.geometry_drift,
    )
    run_concurrently(
        spark,
        *(
            lambda job=job: assert_job_matches_reference(job, spark, data_dir)
            for job in jobs
        ),
    )


def test_clustering_is_exact_in_dense_areas(crowded, tmp_path):
    rng = random.Random(2)
    points = [(0.0, 0.0)] * 200 + [
        (rng.uniform(0, 7e-5), rng.uniform(0, 7e-5)) for _ in range(300)
    ]
    points += [
        (rng.uniform(-180, 180), 90 - rng.uniform(0, 2e-5)) for _ in range(40)
    ] + [(180.0, 1.0), (-179.999999, 1.0)]
    data_dir = write_tables(
        tmp_path,
        stored_nodes=[(node_id, *point, None) for node_id, point in enumerate(points)],
    )
    assert_job_matches_reference(connectivity.cluster_close_nodes, crowded, data_dir)


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_spatial_joins_handle_long_segments_and_shared_endpoints(
    request, session, tmp_path
):
    rng = random.Random(6)

    def sample_point(degrees):
        return round(3 + rng.uniform(-degrees, degrees), 7), round(
            -2 + rng.uniform(-degrees, degrees), 7
        )

    lines = [[(0, 0), sample_point(0.003)] for _ in range(30)] + [
        [sample_point(0.003), sample_point(0.003)] for _ in range(30)
    ]
    lines += [[sample_point(2), sample_point(2)] for _ in range(20)] + [
        [(3, -40), (3, 40)],
        [(-170, -2), (170, -2)],
    ]
    data_dir = write_tables(
        tmp_path,
        input_ways=[
            (way, "u", f"LINESTRING({format_coordinates(line)})", None)
            for way, line in enumerate(lines)
        ],
        input_points=[
            (f"POINT({format_coordinates([point])})", None)
            for point in [(0, 0), (100, -2.0001), *map(sample_point, [0.004] * 60)]
        ],
    )
    for job in (input_quality.unnoded_crossings, input_quality.locate_points_on_ways):
        assert_job_matches_reference(job, request.getfixturevalue(session), data_dir)


def test_ways_with_several_hubs_count_each_neighbour_once(crowded, tmp_path):
    rng = random.Random(4)
    links = [
        (way, rng.choice([0, 0, 1, 2, 3, *[rng.randrange(200)] * 8]), position)
        for way in range(250)
        for position in range(3)
    ]
    assert_job_matches_reference(
        connectivity.way_neighbour_counts,
        crowded,
        write_tables(tmp_path, stored_links=links),
    )


@pytest.mark.parametrize(
    "nodes, ways_per_node",
    [(5000, 40), (1000, 36)],
    ids=["the same ways", "ever other ways"],
)
def test_count_neighbours_scales_to_long_overlapping_ways(spark, nodes, ways_per_node):
    rng = random.Random(7)
    links = [
        (way, node)
        for node in range(1, nodes + 1)
        for way in rng.sample(range(40), ways_per_node)
    ]
    links += [(way, 0) for way in range(30, 2030)]
    counts_df = count_neighbours(
        spark.createDataFrame(links, "way_id BIGINT, node_id BIGINT")
    )
    expected = [(way, 39 if way < 30 else 2029, int(way == 0)) for way in range(40)]
    assert_same_rows(counts_df, expected + [(way, 1999, 30) for way in range(40, 2030)])


def test_border_refinement_reaches_distant_junction():
    """Three 200-node streets connect two junctions. The end junction is in region 1 and continues into a long road."""
    streets = [
        [0, *range(1000 * street, 1000 * street + 200), 9000] for street in (1, 2, 3)
    ]
    edges = [
        edge for street in [*streets, range(9000, 9900)] for edge in pairwise(street)
    ]
    endpoints = dict(zip(("src", "dst"), zip(*edges)))
    regions = {
        f"{end}_region": [int(node >= 9000 or node % 1000 >= 50) for node in nodes]
        for end, nodes in endpoints.items()
    }
    limits = pa.table({"node": [0, None], "region": [None, 0], "room": [None, 600]})
    moves = partitioning._refine_block_borders(pa.table(endpoints | regions), limits)
    moved_ids = moves["node_id"].to_pylist()
    assert (
        moved_ids[:451]
        == [*(node for street in streets for node in street[51:-1]), 9000]
        and len(moved_ids) <= 600
    )


def test_simplifying_line_split_across_tasks_matches_reference(
    crowded, tmp_path, monkeypatch
):
    rng = random.Random(5)
    angles = [2 * math.pi * step / 400 for step in range(400)]
    shapes = [
        [(angle / 100, math.sin(angle) / 100 + rng.gauss(0, 2e-5)) for angle in angles],
        [(1 + angle / 100, rng.uniform(0, 1e-6)) for angle in angles],
        [
            (2 + math.cos(angle) / 100, math.sin(angle) / 70 + rng.gauss(0, 1e-6))
            for angle in angles
        ],
        [(3.0, 0.0), (3.1, 0.1), (3.2, 0.0)],
    ]
    nodes = [
        (1000 * way + i, *point)
        for way, shape in enumerate(shapes, 1)
        for i, point in enumerate(shape)
    ]
    links = [(node // 1000, node, node % 1000) for node, *_ in nodes] + [
        (3, 3000, 400),
        (4, 1130, 3),
    ]
    data_dir = write_tables(
        tmp_path,
        stored_nodes=nodes,
        stored_ways=[(way,) for way in range(1, 5)],
        stored_links=links,
    )
    simplify = routing_operators._douglas_peucker
    max_points = block_edges(crowded) + 1

    def simplify_with_size_check(lines, tolerance):
        assert max(lines.value_lengths().to_pylist()) <= max_points
        return simplify(lines, tolerance)

    monkeypatch.setattr(routing_operators, "_douglas_peucker", simplify_with_size_check)
    assert_job_matches_reference(routing.simplify_ways, crowded, data_dir)


def test_stage_compaction_preserves_rows_without_rewriting_large_file(spark):
    staging_table = GrowingStage(most_parts=2)
    initial_df, _ = staging_table.append(spark.range(100, numPartitions=1))
    for row_id in range(100, 104):
        df, metrics = staging_table.append(
            spark.range(row_id, row_id + 1, numPartitions=1), newest=F.min("id")
        )
    assert_same_rows(df, [(row_id,) for row_id in range(104)])
    assert (
        metrics["newest"] == 103
        and len(df.inputFiles()) == 2
        and initial_df.inputFiles()[0] in df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_temporary_stages_are_deleted_on_context_exit(spark):
    with temporary_stages(spark) as stage_temporary:
        file, *_ = stage_temporary(spark.range(3)).inputFiles()
    assert not scratch_folder(spark, "probe").exists(file)


def test_scratch_cleanup_deletes_only_tables_staged_in_its_context(spark):
    outer_df = stage(spark.range(3))
    with releasing_scratch():
        (inner_files,) = run_concurrently(spark, lambda: stage(outer_df).inputFiles())
    assert (
        not scratch_folder(spark, "probe").exists(inner_files[0])
        and outer_df.count() == 3
    )
