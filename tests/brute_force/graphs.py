"""Reference implementations of the road network graph jobs."""

import heapq
import math
from collections import Counter

from tests.brute_force import terms
from tests.brute_force.tables import LatitudeIndex
from tests.brute_force.terms import group


def find_reachable_nodes(start, onward):
    visited, queue = {start}, [start]
    for node in queue:
        for neighbour in onward[node]:
            if neighbour not in visited:
                visited.add(neighbour)
                queue.append(neighbour)
    return visited


def find_components(neighbours):
    visited = set()
    for node in neighbours:
        if node not in visited:
            component = find_reachable_nodes(node, neighbours)
            visited |= component
            yield component


def find_strong_components(onward, backward):
    unassigned = set(onward)

    class SubgraphView:
        def __init__(self, arcs):
            self.arcs = arcs

        def __getitem__(self, node):
            return self.arcs[node] & unassigned

    for node in onward:
        if node in unassigned:
            component = find_reachable_nodes(
                node, SubgraphView(onward)
            ) & find_reachable_nodes(node, SubgraphView(backward))
            unassigned -= component
            yield component


def distances(source, onward, weight, limit=math.inf):
    settled, heap = {}, [(0.0, source)]
    while heap and heap[0][0] <= limit:
        distance, node = heapq.heappop(heap)
        if node not in settled:
            settled[node] = distance
            for neighbour in onward[node]:
                heapq.heappush(heap, (distance + weight(node, neighbour), neighbour))
    return settled


def get_smaller_side_size(neighbours, a, b):
    """Return the size of the smaller component after removing edge (a, b), or None if its endpoints stay connected."""
    sides, queues = [{a}, {b}], [[a], [b]]
    for step in range(len(neighbours) + 1):
        for visited, other_visited, queue in zip(sides, sides[::-1], queues):
            if step == len(queue):
                return step
            for node in (
                neighbours[queue[step]] - visited - ({a, b} if step == 0 else set())
            ):
                if node in other_visited:
                    return None
                visited.add(node)
                queue.append(node)
    return None


def core(neighbours):
    remaining, candidates = set(neighbours), set(neighbours)
    while leaves := {
        node for node in candidates & remaining if len(neighbours[node] & remaining) < 2
    }:
        remaining -= leaves
        candidates = {neighbour for leaf in leaves for neighbour in neighbours[leaf]}
    return remaining


def _get_largest_component(parts):
    return min(
        parts, key=lambda component: (-len(component), min(component)), default=set()
    )


def connected_components(t):
    components = list(
        find_components({node: t.neighbours.get(node, ()) for node in t.places})
    )
    largest = _get_largest_component(components)
    return [
        (node, min_id, len(component), component is largest)
        for component, min_id in zip(components, map(min, components))
        for node in component
    ]


def oneway_components(t):
    components, status_by_node = list(find_strong_components(t.onward, t.backward)), {}
    if largest := _get_largest_component(components):
        for status, nodes in (
            ("no_entry", find_reachable_nodes(min(largest), t.backward)),
            ("no_exit", find_reachable_nodes(min(largest), t.onward)),
            ("main", largest),
        ):
            status_by_node |= dict.fromkeys(nodes, status)
    return [
        (node, min_id, len(component), status_by_node.get(node, "apart"))
        for component, min_id in zip(components, map(min, components))
        for node in component
    ]


def critical_edges(t):
    return [
        (*edge, side_size)
        for edge in t.edges
        if (side_size := get_smaller_side_size(t.neighbours, *edge))
    ]


def prune_dead_ends(t):
    labels = {node: (True, node, 0) for node in core(t.neighbours)}
    queue = list(labels)
    for node in queue:
        for neighbour in t.neighbours[node]:
            if neighbour not in labels:
                labels[neighbour] = False, labels[node][1], labels[node][2] + 1
                queue.append(neighbour)
    return [(node, *labels.get(node, (False, None, None))) for node in t.neighbours]


def merge_way_chains(t):
    interior_nodes = {
        node for node, neighbours in t.neighbours.items() if len(neighbours) == 2
    }
    adjacent_edges = {
        edge: [
            tuple(sorted((node, neighbour)))
            for node in edge
            if node in interior_nodes
            for neighbour in t.neighbours[node]
        ]
        for edge in t.edges
    }
    for chain in find_components(adjacent_edges):
        endpoints = [
            node for edge in chain for node in edge if node not in interior_nodes
        ]
        ways = {segment.way for edge in chain for segment in t.edges[edge]}
        length = sum(t.metres(*edge) for edge in chain)
        yield *min(chain), len(chain), length, len(ways), min(
            endpoints, default=None
        ), max(endpoints, default=None)


def way_neighbour_counts(t):
    ways_by_node = {
        node: {link.way_id for link in links}
        for node, links in group(t.stored_links, lambda link: link.node_id).items()
    }
    for way, links in t.links_by_way.items():
        adjacent_ways = set().union(
            *(ways_by_node[node] for node in {link.node_id for link in links})
        ) - {way}
        yield way, len(adjacent_ways), min(adjacent_ways, default=None)


def cluster_close_nodes(t):
    node_index = LatitudeIndex(t.places.values())
    neighbours = {
        node: [
            other
            for other in node_index.around(node, 0.5)
            if terms.metres(node, other) <= 0.5
        ]
        for node in node_index.items
    }
    for cluster in find_components(neighbours):
        ids, lons, lats, _ = zip(*cluster)
        summary = min(ids), len(ids), sum(lons) / len(ids), sum(lats) / len(ids)
        yield from ((node, *summary) for node in ids)


def _find_depots(t):
    return [
        node
        for node in t.neighbours
        if terms.get_non_null_tags(t.places[node].tags).get("amenity") == "depot"
    ]


def nearest_depot(t):
    routes = {node: [] for node in t.neighbours}
    for depot in _find_depots(t):
        for node, distance in distances(depot, t.onward, t.metres).items():
            if not routes[node] or distance <= min(routes[node])[0] + 1:
                routes[node].append((distance, depot))
    return [
        (
            (node, terms.select_nearest(candidates)[1], min(candidates)[0])
            if candidates
            else (node, None, None)
        )
        for node, candidates in routes.items()
    ]


def depot_distance_matrix(t):
    depots = set(_find_depots(t))
    for start in depots:
        for end, route_distance in distances(start, t.onward, t.metres, 3000).items():
            if end in depots and end != start:
                direct_distance = t.metres(start, end)
                yield start, end, route_distance, direct_distance, (
                    route_distance / direct_distance if direct_distance else None
                )


def hops_from_main_roads(t):
    frontier = {
        way: way
        for way, refs in t.courses.items()
        if refs and t.tag(way, "highway") in ("motorway", "trunk", "primary")
    }
    visited, hops = {}, 0
    while frontier:
        visited |= {way: (hops, main_road) for way, main_road in frontier.items()}
        main_road_by_node = {
            node: frontier[way]
            for way in sorted(frontier, key=frontier.get, reverse=True)
            for node in t.courses[way]
        }
        candidates = (
            (
                way,
                [main_road_by_node[node] for node in refs if node in main_road_by_node],
            )
            for way, refs in t.courses.items()
            if way not in visited
        )
        frontier, hops = {
            way: min(main_roads) for way, main_roads in candidates if main_roads
        }, hops + 1
    return [(way, *visited.get(way, (None, None))) for way in t.ways]


def count_shortest_routes(pieces):
    """Compute edge betweenness: count the shortest paths between all junction pairs that use each (way, piece)."""
    arcs = {}
    for way, piece_number, a, b, _, length, forward, backward, _ in sorted(
        pieces, key=lambda piece: (piece[5], piece[:2]), reverse=True
    ):
        arcs |= {
            arc: (length, (way, piece_number))
            for arc, permitted in (((a, b), forward), ((b, a), backward))
            if permitted
        }
    successors = {
        node: [b for a, b in arcs if a == node]
        for node in {node for arc in arcs for node in arc}
    }
    counts = Counter()
    for source in successors:
        dist = distances(source, successors, lambda a, b: arcs[a, b][0])
        parents = {
            b: a
            for a in dist
            for b in successors[a]
            if dist[a] + arcs[a, b][0] == dist[b]
        }
        descendant_counts = Counter()
        for node in sorted(dist.keys() - {source}, key=dist.get, reverse=True):
            counts[arcs[parents[node], node][1]] += 1 + descendant_counts[node]
            descendant_counts[parents[node]] += 1 + descendant_counts[node]
    return counts
