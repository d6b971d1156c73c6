"""Tests for graph algorithms with poor locality: long chains, hubs and random graphs split into many small blocks."""

import random

import pyarrow as pa
import pytest

from tests.brute_force import graphs
from tests.brute_force.terms import group
from tests.comparing import assert_same_rows, collect_rows
from waymesh.graph.blocks import Graph
from waymesh.graph.components import component_labels
from waymesh.graph.cuts import bridges, dead_end_edges
from waymesh.graph.paths import shortest_routes
from waymesh.graph.strong import label_strong_components
from waymesh.session import BLOCK_EDGES, run_concurrently


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_EDGES, 40)
    return session


def scattered():
    """Return the arcs of a sparse random graph with a hub and random locality keys."""
    rng = random.Random(3)
    arcs = {(rng.randrange(-40, 80), rng.randrange(-40, 80)) for _ in range(200)}
    arcs |= {(0, node)[:: rng.choice([1, -1])] for node in range(60, 90)}
    return [(a, b, rng.randrange(1000)) for a, b in sorted(arcs) if a != b]


def stretched():
    """Return the arcs of a directed cycle, its tail and a disconnected path, each longer than a block."""
    cycle = [(node, (node + 1) % 60) for node in range(60)]
    path = [(node, node + 1) for node in range(100, 200)]
    tail = [(-node, -node - 1) for node in range(70)]
    return [
        (a, b, locality) for locality, (a, b) in enumerate(path + tail[::-1] + cycle)
    ]


def archipelago():
    """Return the arcs of many small, disjoint random graphs, each spanning a few adjacent blocks."""
    rng, arcs = random.Random(8), set()
    for start in range(0, 400, 10):
        arcs |= {
            tuple(rng.sample(range(start, start + 10), 2))
            for _ in range(rng.randrange(4, 16))
        }
    return [(a, b, a + rng.randrange(15)) for a, b in sorted(arcs)]


def build_graph(session, arcs):
    rows = [
        {"src": a, "dst": b, "locality": locality, "weight": float(weight(a, b))}
        for a, b, locality in arcs
    ]
    return Graph.of(session.createDataFrame(pa.Table.from_pylist(rows)))


def weight(a, b):
    return (a * b) % 4


def build_adjacency(edges):
    return {node: {b for a, b in edges if a == node} for edge in edges for node in edge}


def parts(labels):
    return sorted(
        sorted(node for node, _ in members)
        for members in group(collect_rows(labels), lambda row: row[1]).values()
    )


@pytest.mark.parametrize("shape", [scattered, stretched, archipelago])
def test_components_bridges_and_dead_ends(session, shape):
    edges = {(min(a, b), max(a, b)): locality for a, b, locality in shape()}
    graph = build_graph(
        session, [(*edge, locality) for edge, locality in edges.items()]
    )
    labels, bridge_rows, dead_end_rows = run_concurrently(
        session,
        *(
            lambda func=func: collect_rows(func(graph))
            for func in (component_labels, bridges, dead_end_edges)
        ),
    )

    adjacency = build_adjacency([*edges, *(edge[::-1] for edge in edges)])
    sizes = {
        node: len(component)
        for component in graphs.find_components(adjacency)
        for node in component
    }
    core = graphs.core(adjacency)
    assert graph.blocks > 4
    assert parts(labels) == sorted(map(sorted, graphs.find_components(adjacency)))
    assert_same_rows(
        (row[:2] for row in dead_end_rows),
        [edge for edge in edges if not core.issuperset(edge)],
    )
    assert_same_rows(
        [
            (a, b, min(side_size, sizes[a] - side_size))
            for a, b, side_size in bridge_rows
        ],
        [
            (*edge, side_size)
            for edge in edges
            if (side_size := graphs.get_smaller_side_size(adjacency, *edge))
        ],
    )


@pytest.mark.parametrize("shape", [scattered, stretched, archipelago])
def test_strongly_connected_components(session, shape):
    arcs = [arc[:2] for arc in shape()]
    expected = graphs.find_strong_components(
        build_adjacency(arcs), build_adjacency([arc[::-1] for arc in arcs])
    )
    assert parts(label_strong_components(build_graph(session, shape()))) == sorted(
        sorted(component) for component in expected if len(component) > 1
    )


def test_shortest_routes_break_ties_by_lowest_source_id_across_blocks(session):
    sources = [-7, 3, 41]
    successors = build_adjacency([arc[:2] for arc in scattered()])
    seeds_df = session.createDataFrame(
        pa.table({"search": [0] * 3, "node": sources, "source": sources})
    )
    routes = [
        (node, distance, source)
        for source in sources
        for node, distance in graphs.distances(source, successors, weight).items()
    ]
    labels_df = shortest_routes(build_graph(session, scattered()), seeds_df).select(
        "node", "distance", "source"
    )
    assert_same_rows(
        labels_df, map(min, group(routes, lambda route: route[0]).values())
    )


def test_lower_source_id_is_kept_only_within_tolerance(session):
    path_edges = [
        {"src": node, "dst": node + 1, "locality": node, "weight": 1.0}
        for node in range(10, 100)
    ]
    source_edges = [
        {"src": source, "dst": 10, "locality": 50 * source, "weight": 9 - source / 10}
        for source in (1, 2, 3)
    ]
    graph = Graph.of(
        session.createDataFrame(pa.Table.from_pylist(path_edges + source_edges))
    )
    seeds_df = session.range(1, 4).selectExpr(
        "0 AS search", "id AS node", "id AS source"
    )
    labels_df = (
        shortest_routes(graph, seeds_df, tolerance=0.15)
        .where("node >= 10")
        .select("node", "source")
    )
    assert_same_rows(
        labels_df, [(node, source) for node in range(10, 101) for source in (2, 3)]
    )
