"""Tests that approximate, heuristic and ML jobs stay within their documented bounds."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import correlation, fmean

import pytest

from tests.brute_force import graphs, stored, terms
from tests.brute_force.tables import ReferenceTables
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import write_tables
from waymesh.plans import (
    building,
    connectivity,
    exporting,
    input_quality,
    models,
    network_quality,
    routing,
)
from waymesh.session import run_concurrently
from waymesh.sources.stores import FolderStore
from waymesh.sources.topology_tables import read_topology


def test_node_estimates_are_within_five_percent(spark, medium):
    links = ReferenceTables(medium).built.links
    links_by_tile = terms.group(links, lambda link: "%d/%d" % terms.tile(link)) | {
        "all": links
    }
    result = collect_rows(input_quality.approx_nodes_per_tile(spark, medium))
    assert_same_rows(
        (row[:2] for row in result),
        [(tile, len(group)) for tile, group in links_by_tile.items()],
    )
    for tile, _, estimate in result:
        assert estimate == pytest.approx(
            len({link.node_id for link in links_by_tile[tile]}), rel=0.05, abs=3
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_reports_all_hot_nodes_and_no_infrequent_nodes(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    counts = Counter(link.node_id for link in ReferenceTables(folder).built.links)
    total = counts.total()
    result = collect_rows(input_quality.approx_hot_nodes(spark, folder))
    assert {row[0] for row in result} >= {
        node for node, n in counts.items() if n >= total / 1000
    }
    for node, estimate, reported_total in result:
        assert reported_total == total
        assert abs(estimate - counts[node]) <= total / 2000 <= counts[node]


def test_quantile_rank_error_is_within_tolerance(spark, medium):
    tables = ReferenceTables(medium)
    segments_by_class = terms.group(
        tables.segments, lambda segment: tables.tag(segment.way, "highway") or ""
    )
    result = collect_rows(
        network_quality.approx_segment_length_quantiles(spark, medium)
    )
    assert_same_rows(
        (row[:3] for row in result),
        [
            (name, pct, len(segments))
            for name, segments in segments_by_class.items()
            for pct in (1, 10, 50, 90, 99)
        ],
    )
    for highway, pct, count, length in result:
        lengths = sorted(
            tables.metres(segment.a, segment.b)
            for segment in segments_by_class[highway]
        )
        tolerance = 0.005 * count + 1
        assert (
            bisect_left(lengths, length - 1e-9) + 1 - tolerance
            <= count * pct / 100
            <= bisect_right(lengths, length + 1e-9) + tolerance
        )


def test_stratified_sample_is_reproducible_with_exact_sizes_and_valid_topology(
    spark, crowded, odd, tmp_path
):
    tables = ReferenceTables(odd)
    sampled_rows = collect_rows(
        exporting.sample_test_extract(spark, odd, str(tmp_path))
    )
    sizes = Counter(
        tables.tag(way, "highway") or ""
        for way, node_ids in tables.courses.items()
        if node_ids
    )
    assert Counter(row[1:3] for row in sampled_rows) == {
        group: math.ceil(group[1] / 10) for group in sizes.items()
    }
    assert all(
        refs == terms.commas(tables.courses[way]) for way, _, _, refs in sampled_rows
    )
    assert_same_rows(exporting.sample_test_extract(crowded, odd), sampled_rows)
    assert set(collect_rows(exporting.sample_test_extract(spark, odd, seed=2))) != set(
        sampled_rows
    )

    sample = read_topology(FolderStore(spark, tmp_path))
    links = [(row[0], node) for row in sampled_rows for node in tables.courses[row[0]]]
    assert_same_rows(sample.ways, [tables.ways[row[0]] for row in sampled_rows])
    assert_same_rows(sample.links.select("way_id", "node_id"), links)
    assert_same_rows(sample.nodes, {tables.nodes[node] for _, node in links})


def test_betweenness_is_exact_with_all_sources_and_close_when_sampled(spark, small):
    exact = graphs.count_shortest_routes(
        list(stored.routing_edges(ReferenceTables(small)))
    )
    full, sampled = run_concurrently(
        spark,
        *(
            lambda n=n: collect_rows(routing.approx_edge_betweenness(spark, small, n))
            for n in (1000, 32)
        ),
    )
    assert {row[:2]: row[-1] for row in full if row[-1]} == exact
    assert (
        correlation([row[-1] for row in sampled], [exact[row[:2]] for row in sampled])
        > 0.9
    )


def test_betweenness_is_within_reported_error_bounds(spark, medium):
    exact = graphs.count_shortest_routes(
        list(stored.routing_edges(ReferenceTables(medium)))
    )
    result = routing.approx_edge_betweenness(spark, medium).collect()
    errors = [abs(row.betweenness - exact[row.way_id, row.piece_no]) for row in result]
    assert all(0 < row.error_bound >= error for row, error in zip(result, errors))
    top_edges = sorted(zip(result, errors), key=lambda pair: -pair[0].betweenness)[:100]
    assert fmean(error <= 3 * row.standard_error for row, error in top_edges) > 0.9


def test_regions_are_balanced_with_smaller_edge_cut_than_longitude_strips(
    spark, medium
):
    tables = ReferenceTables(medium)
    result = collect_rows(connectivity.partition_network(spark, medium))
    region = {row[0]: row[1] for row in result}
    sizes = Counter(region.values())
    cut_counts = {
        node: sum(region[other] != region[node] for other in neighbours)
        for node, neighbours in tables.neighbours.items()
    }
    assert_same_rows(
        result,
        [
            (node, region[node], sizes[region[node]], cut_counts[node])
            for node in tables.neighbours
        ],
    )
    assert len(sizes) == 16 and max(sizes.values()) <= 1.05 * len(region) / 16
    strip_by_node = {
        node: 16 * rank // len(region)
        for rank, node in enumerate(
            sorted(region, key=lambda node: tables.places[node].lon)
        )
    }
    assert sum(cut_counts.values()) / 2 < 0.5 * sum(
        strip_by_node[a] != strip_by_node[b] for a, b in tables.edges
    )


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_service_regions_beat_grid_baseline_and_converge(spark, request, tables):
    def compute_inertia(clusters):
        means = {key: sum(members) / len(members) for key, members in clusters.items()}
        return sum(
            abs(point - means[key]) ** 2
            for key, members in clusters.items()
            for point in members
        )

    def get_grid_cell(point):
        return tuple(
            min(3, int(4 * (value - min(axis)) / (max(axis) - min(axis))))
            for value, axis in zip((point.real, point.imag), bounds)
        )

    folder = request.getfixturevalue(tables)
    result = collect_rows(models.cluster_service_regions(spark, folder))
    points = [complex(*row[1:3]) for row in result]
    centroid_by_point = {complex(*row[1:3]): complex(*row[4:]) for row in result}
    centroids = set(centroid_by_point.values())
    bounds = [(min(axis), max(axis)) for axis in list(zip(*result))[1:3]]
    assert_same_rows(
        (row[:3] for row in result),
        (node[:3] for node in ReferenceTables(folder).places.values()),
    )
    assert len({row[3:] for row in result}) == len(centroids) and {
        row[3] for row in result
    } <= set(range(16))
    assert all(
        abs(point - assigned)
        <= min(abs(point - centroid) for centroid in centroids) + 1e-12
        for point, assigned in centroid_by_point.items()
    )
    inertia = sum(abs(point - centroid_by_point[point]) ** 2 for point in points)
    assert inertia <= compute_inertia(terms.group(points, get_grid_cell))
    assert compute_inertia(terms.group(points, centroid_by_point.get)) > 0.98 * inertia


def test_highway_classifier_beats_majority_baseline_and_is_partition_independent(
    spark, crowded, medium, tmp_path
):
    tables = ReferenceTables(medium)
    result = collect_rows(models.predict_highway_class(spark, medium, str(tmp_path)))
    assert_same_rows(
        ((row[0], row[2]) for row in result),
        [(way, tables.tag(way, "highway") or None) for way in tables.ways],
    )
    assert all(
        split == ("unlabelled" if not actual else "train" if way % 5 else "test")
        for way, split, actual, _, _ in result
    )
    label_counts = Counter(row[2] for row in result if row[1] == "train")
    test_rows = [row for row in result if row[1] == "test"]
    assert all(row[3] in label_counts and 0 <= row[4] <= 1 for row in result)
    accuracy = fmean(row[2] == row[3] for row in test_rows)
    assert accuracy >= 0.15 + fmean(
        row[2] == label_counts.most_common(1)[0][0] for row in test_rows
    )
    assert_same_rows(
        FolderStore(spark, tmp_path).load("highway_report"),
        [(len(test_rows), accuracy)],
    )
    assert_same_rows(models.predict_highway_class(crowded, medium), result)


def test_speed_imputation_beats_mean_baseline_without_label_leakage(
    spark, medium, tmp_path
):
    result = collect_rows(models.impute_maxspeed(spark, medium))
    labels = [row[2] for row in result if row[1] == "train"]
    test_rows = [row for row in result if row[1] == "test"]
    assert all(min(labels) <= row[3] <= max(labels) for row in result)
    assert fmean(abs(row[2] - row[3]) for row in test_rows) <= 0.7 * fmean(
        abs(row[2] - fmean(labels)) for row in test_rows
    )

    test_way_ids = {row[0] for row in test_rows}
    ways = [
        (
            way._replace(tags=way.tags[:-1] + ', "maxspeed": 999}')
            if way.way_id in test_way_ids
            else way
        )
        for way in ReferenceTables(medium).stored_ways
    ]
    relabelled_df = models.impute_maxspeed(
        spark, write_tables(tmp_path, stored_ways=ways[::-1])
    )
    assert_same_rows(
        relabelled_df.select("way_id", "predicted"),
        ((row[0], row[3]) for row in result),
    )


def test_only_plain_positive_numbers_are_speed_labels(spark, tmp_path):
    cases = {
        1: ('"050"', 50),
        2: ("50", 50),
        3: ('"30 mph"', None),
        4: ("0", None),
        5: ("7", 7),
        6: ("1000", None),
        7: ("30.0", None),
    }
    folder = write_tables(
        tmp_path,
        stored_ways=[
            (way, None, None, f'{{"maxspeed": {text}}}')
            for way, (text, _) in cases.items()
        ],
    )
    assert_same_rows(
        models.impute_maxspeed(spark, folder).drop("split"),
        [(way, label, 50.0) for way, (_, label) in cases.items()],
    )


def test_both_models_fit_on_single_training_row(spark, tmp_path):
    ways = [
        (1, None, None, '{"highway": "track", "maxspeed": 20}'),
        (5, None, None, '{"highway": "path"}'),
    ]
    folder = write_tables(tmp_path, stored_ways=ways)
    classes, speeds = run_concurrently(
        spark,
        *(
            lambda job=job: collect_rows(job(spark, folder))
            for job in (models.predict_highway_class, models.impute_maxspeed)
        ),
    )
    assert_same_rows(
        classes,
        [(1, "train", "track", "track", 1.0), (5, "test", "path", "track", 1.0)],
    )
    assert_same_rows(speeds, [(1, "train", 20, 20.0), (5, "unlabelled", None, 20.0)])


def test_injected_anomaly_ranks_first(spark, small, tmp_path):
    tables = ReferenceTables(small)
    anomalous_way_id = next(
        way for way in tables.ways if tables.tag(way, "highway") == "residential"
    )
    tags = '{"highway": "residential", "lanes": 9, "maxspeed": 140, "surface": "lava", "width": 40}'
    ways = [
        way._replace(tags=tags) if way.way_id == anomalous_way_id else way
        for way in tables.stored_ways
    ]
    folder = write_tables(
        tmp_path,
        stored_ways=ways,
        stored_nodes=tables.stored_nodes,
        stored_links=tables.stored_links,
    )
    scores = sorted(
        collect_rows(models.way_anomaly_scores(spark, folder)), key=lambda row: -row[2]
    )
    assert len(scores) == len(ways) and scores[-1][2] >= 0
    assert scores[0][0] == anomalous_way_id


def write_tagged_ways(folder, tags_per_way):
    return write_tables(
        folder,
        stored_ways=[
            (way, None, None, json.dumps(tags)) for way, tags in enumerate(tags_per_way)
        ],
    )


def test_highway_classifier_handles_high_cardinality_labels(spark, tmp_path):
    folder = write_tagged_ways(
        tmp_path,
        ({"highway": f"class {way % 101}", "hint": way % 101} for way in range(1010)),
    )
    predictions = models.predict_highway_class(spark, folder).collect()
    assert len(predictions) == 1010 and all(
        row.predicted == row.actual for row in predictions
    )


def test_speed_imputation_handles_high_cardinality_features(spark, tmp_path):
    refs = [way % 1201 for way in range(3603)]
    folder = write_tagged_ways(
        tmp_path,
        ({"ref": ref, "lit": ref % 2, "maxspeed": 10 + ref * 37 % 121} for ref in refs),
    )
    test_rows = models.impute_maxspeed(spark, folder).where("split = 'test'").collect()
    assert fmean(abs(row.predicted - row.actual) for row in test_rows) < 1


def test_rare_keys_and_missing_common_keys_are_flagged_as_anomalies(spark, tmp_path):
    common = {"highway": "residential", "surface": "asphalt"}
    anomalies = [
        common | {"bridge": "yes"},
        common | {"tunnel": "yes"},
        common | {"topo:layer": 99},
        {"highway": "residential"},
    ]
    tags_per_way = (
        tags | {"name": f"Street {way}"}
        for way, tags in enumerate([*anomalies, *[common] * 495])
    )
    scores_df = models.way_anomaly_scores(
        spark, write_tagged_ways(tmp_path, tags_per_way)
    ).where("score > 0")
    reasons = ["bridge=yes", "tunnel=yes", "topo:layer=99", "no surface"]
    assert_same_rows(scores_df.select("way_id", "reason"), enumerate(reasons))


def test_approximate_jobs_accept_empty_tables(spark, empty):
    jobs = (
        building.repair_connectivity,
        connectivity.partition_network,
        input_quality.approx_hot_nodes,
        models.cluster_service_regions,
        models.impute_maxspeed,
        models.predict_highway_class,
        routing.approx_edge_betweenness,
    )
    assert run_concurrently(
        spark, *(lambda job=job: collect_rows(job(spark, empty)) for job in jobs)
    ) == [[]] * len(jobs)
    assert collect_rows(input_quality.approx_nodes_per_tile(spark, empty)) == [
        ("all", 0, 0)
    ]
