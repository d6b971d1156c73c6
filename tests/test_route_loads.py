"""Tests that route counts are exact and that shortest-path trees are never materialized."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.brute_force import graphs
from tests.comparing import assert_same_rows, settings, track_staged_row_counts
from tests.test_graph import build_adjacency, archipelago, stretched
from waymesh.graph.blocks import Graph
from waymesh.graph.loads import compute_route_loads
from waymesh.plans.routing import approx_edge_betweenness
from waymesh.session import BLOCK_EDGES


def lattice():
    """Return the arcs of a square grid with some one-way edges and many tied shortest paths."""
    rng, width = random.Random(5), 20
    edges = [
        (node, node + step)
        for node in range(width * width)
        for step in (1, width)
        if (node + 1) % width
    ]
    return [
        (a, b, edge[0])
        for edge in edges
        for a, b in (edge, edge[::-1])
        if rng.random() < 0.85
    ]


def length(a, b):
    return 1.0 + (a * b) % 3


def compute_expected_loads(arcs, sources):
    successors = build_adjacency(arcs)
    route_counts = Counter()
    sum_squares = Counter()
    for source in sources & successors.keys():
        distances, descendant_counts = (
            graphs.distances(source, successors, length),
            Counter(),
        )
        nodes_desc = sorted(distances, reverse=True)
        parents = {
            b: a
            for a in nodes_desc
            for b in successors[a]
            if distances[a] + length(a, b) == distances[b]
        }
        for node in sorted(parents, key=distances.get, reverse=True):
            route_counts[parents[node], node] += 1 + descendant_counts[node]
            sum_squares[parents[node], node] += (1 + descendant_counts[node]) ** 2
            descendant_counts[parents[node]] += 1 + descendant_counts[node]
    return [(*arc, route_counts[arc], float(sum_squares[arc])) for arc in route_counts]


@pytest.mark.parametrize(
    "shape, per_block",
    [(lattice, 500), (lattice, 5000), (stretched, 40), (archipelago, 30)],
)
def test_route_loads_match_sequential_single_source_searches(spark, shape, per_block):
    arcs = shape()
    sources = {-9999, *range(-62, 400, 19)}
    rows = [
        {"src": a, "dst": b, "locality": locality, "weight": length(a, b)}
        for a, b, locality in arcs
    ]
    with settings(spark, {BLOCK_EDGES: per_block}):
        graph = Graph.contracted(
            spark.createDataFrame(pa.Table.from_pylist(rows)), len(rows)
        )
        loads_df = compute_route_loads(
            graph, spark.createDataFrame(pa.table({"node": list(sources)}))
        )
    assert_same_rows(
        loads_df, compute_expected_loads([arc[:2] for arc in arcs], sources)
    )


def test_betweenness_does_not_materialize_all_source_junction_pairs(
    spark, medium, monkeypatch
):
    staged_row_counts = track_staged_row_counts(monkeypatch)
    num_sources = 200
    edges = approx_edge_betweenness(spark, medium, num_sources).collect()
    junctions = {node for edge in edges for node in (edge.from_node, edge.to_node)}
    assert max(staged_row_counts) < 0.2 * num_sources * len(junctions)
