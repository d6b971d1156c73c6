"""Reference implementations of the jobs that export or analyse the stored topology."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from tests.brute_force import terms
from tests.brute_force.raw import list_element_rows
from tests.brute_force.tables import LatitudeIndex
from tests.brute_force.terms import commas, escape, group, metres

METADATA = 'user="test" uid="1" visible="true" version="1" changeset="1" timestamp="2024-01-01T00:00:00Z"'


def _get_osm_elements(t):
    return {id_: (node, node.tags) for id_, node in t.places.items()}, {
        way: (refs, t.ways[way].tags) for way, refs in t.refs.items()
    }


def _get_element_tags(t):
    return [("node", id_, row.tags) for id_, row in t.nodes.items()] + [
        ("way", id_, row.tags) for id_, row in t.ways.items()
    ]


def export_osm_xml(t):
    return list_element_rows(*_get_osm_elements(t))


def export_from_buckets(t):
    return [(kind, id_, refs) for _, kind, id_, _, _, refs, _ in export_osm_xml(t)]


def import_osm_xml(t):
    def format_tags(tags):
        unique_tags = dict(terms.get_round_trip_tags(tags)).items()
        return terms.joined(
            sorted(unique_tags, key=lambda tag: (len(tag[0].encode()), tag[0].encode()))
        )

    coords = {
        id_: f"{terms.ten_decimals(node.lon)} {terms.ten_decimals(node.lat)}"
        for id_, node in t.places.items()
    }
    for id_, node in t.places.items():
        if terms.get_round_trip_tags(node.tags):
            yield "node", id_, f"POINT({coords[id_]})", 0, format_tags(node.tags)
    for way, refs in t.refs.items():
        way_coords = [coords[ref] for ref in refs if ref in coords]
        geom = (
            f"{'LINESTRING' if len(way_coords) > 1 else 'POINT'}({','.join(way_coords)})"
            if way_coords
            else None
        )
        yield "way", way, geom, len(refs) - len(way_coords), format_tags(
            t.ways[way].tags
        )


def export_osm_pbf(t):
    return list_element_rows(
        *_get_osm_elements(t),
        lambda tags: terms.joined(terms.exported(tags)),
        lambda degrees: round(degrees * 1e7) / 1e7,
    )


def verify_osm_xml(t):
    for kind, id_, tags in _get_element_tags(t):
        changed_tag_count = len(
            set(terms.get_non_null_tags(tags).items())
            - set(terms.get_round_trip_tags(tags))
        )
        if id_ not in (t.places if kind == "node" else t.refs):
            yield kind, id_, False, None, None, None
        elif kind == "node":
            yield kind, id_, True, 0, 0, changed_tag_count
        else:
            refs = t.refs[id_]
            yield kind, id_, True, len(t.links_by_way[id_]) - len(refs), sum(
                ref not in t.places for ref in refs
            ), changed_tag_count


def _render_tag_lines(tags):
    return [
        f'\t\t<tag k="{escape(key)}" v="{escape(value.replace(chr(34), ""))}"/>'
        for key, value in terms.exported(tags)
    ]


def render_node_xml(t):
    for id_, node in t.places.items():
        lat = terms.ten_decimals(node.lat)
        lon = terms.ten_decimals(node.lon)
        start = f'\t<node id="{id_}" lat="{lat}" lon="{lon}" {METADATA}'
        self_closing = terms.tag_object(node.tags) is None
        yield id_, (
            start + "/>"
            if self_closing
            else "\n".join([start + ">", *_render_tag_lines(node.tags), "\t</node>"])
        )


def render_way_xml(t):
    for way, refs in t.refs.items():
        lines = [f'\t\t<nd ref="{ref}"/>' for ref in refs] + _render_tag_lines(
            t.ways[way].tags
        )
        yield way, "\n".join([f'\t<way id="{way}" {METADATA}>', *lines, "\t</way>"])


def export_tag_texts(t):
    for kind, id_, tags in _get_element_tags(t):
        for ordinal, (key, value) in enumerate(terms.exported(tags), 1):
            yield kind, id_, ordinal, escape(key), escape(value), escape(
                value.replace('"', "")
            )


def element_counts(t):
    ref_count = sum(map(len, t.refs.values()))
    return [
        ("node", len(t.nodes), len(t.places)),
        ("way", len(t.ways), len(t.refs)),
        ("link", len(t.stored_links), ref_count),
    ]


def export_skips(t):
    for id_ in t.nodes.keys() - t.places.keys():
        yield "node", id_, (
            "no_coordinate" if None in t.nodes[id_][1:3] else "not_on_earth"
        )
    for id_ in t.ways.keys() - t.refs.keys():
        yield "way", id_, "only_missing_nodes" if id_ in t.links_by_way else "no_links"


def _partition_ids(ids):
    return [
        sorted(ids)[index * len(ids) // 7 : (index + 1) * len(ids) // 7]
        for index in range(7)
    ]


def node_export_slices(t):
    assignments = [
        (id_, slice_id)
        for slice_id, ids in enumerate(_partition_ids(t.nodes))
        for id_ in ids
    ]
    return [
        (id_, seq, slice_id, t.nodes[id_].lon, t.nodes[id_].lat)
        for seq, (id_, slice_id) in enumerate(assignments, 1)
    ]


def way_ref_slices(t):
    for slice_id, ways in enumerate(_partition_ids(t.ways)):
        links = [
            link
            for way in ways
            for link in t.links_by_way.get(way, [])
            if link.node_id in t.nodes
        ]
        yield from (
            (link.way_id, link.position, link.node_id, slice_id, seq)
            for seq, link in enumerate(links, 1)
        )


def query_stored_tables(t):
    nodes = {
        way: [link.node_id for link in t.links_by_way.get(way, [])] for way in t.ways
    }
    top_ways = sorted(t.ways, key=lambda way: (-len(nodes[way]), way))[:100]
    return [
        (way, t.ways[way].arc_uuid, len(nodes[way]), len(set(nodes[way])))
        for way in top_ways
    ]


def renumber_nodes(t):
    ranks = {id_: rank for rank, id_ in enumerate(sorted(t.nodes), 1)}
    return [
        (link.way_id, link.position, link.node_id, ranks.get(link.node_id))
        for link in t.stored_links
    ]


def stored_topology_audit(t):
    yield from (
        ("unlocated_node", None, node, None)
        for node in t.nodes.keys() - t.places.keys()
    )
    yield from (
        ("unused_node", None, node, None)
        for node in t.nodes.keys() - {link.node_id for link in t.stored_links}
    )
    yield from (
        ("way_without_refs", way, None, None) for way in t.ways.keys() - t.refs.keys()
    )
    for way, links in t.links_by_way.items():
        positions = Counter(link.position for link in links)
        if sorted(positions) != list(range(1, len(positions) + 1)):
            yield "position_gap", way, None, None
        yield from (
            ("tied_position", way, None, position)
            for position, n in positions.items()
            if n > 1
        )
        yield from (
            ("missing_node", way, link.node_id, link.position)
            for link in links
            if link.node_id not in t.nodes
        )
        yield from (
            ("missing_way", way, link.node_id, link.position)
            for link in links
            if way not in t.ways
        )


def covered(zone, points):
    """Return the points inside the zone or on its boundary, using a winding-number point-in-polygon test."""
    geometry = terms.shape(zone.geom)
    if geometry.kind not in ("POLYGON", "MULTIPOLYGON") or not geometry.vertices:
        return []
    _, lons, lats = zip(*geometry.vertices)
    west = min(lons)
    east = max(lons)
    south = min(lats)
    north = max(lats)
    points = [
        point
        for point in points
        if west <= point.lon <= east and south <= point.lat <= north
    ]
    x = np.array([point.lon for point in points])
    y = np.array([point.lat for point in points])
    masks = {}
    for path, ring in group(geometry.vertices, lambda vertex: vertex.path[:-1]).items():
        angle, boundary = 0, False
        for a, b in zip(ring, ring[1:] + ring[:1]):
            cross = (a.lon - x) * (b.lat - y) - (a.lat - y) * (b.lon - x)
            dot = (a.lon - x) * (b.lon - x) + (a.lat - y) * (b.lat - y)
            angle = angle + np.arctan2(cross, dot)
            boundary = boundary | ((cross == 0) & (dot <= 0))
        inside = np.rint(angle / math.tau) % 2 == 1
        masks[path[:-1]] = (
            boundary | inside
            if path[-1] == 1
            else masks.get(path[:-1], False) & (boundary | ~inside)
        )
    return [
        point
        for point, *in_polygons in zip(points, *masks.values())
        if any(in_polygons)
    ]


def select_extract_elements(t, inside):
    """Return the ways that use any node id in `inside`, and `inside` extended with those ways' valid nodes."""
    ways = (
        [way for way, node_ids in t.courses.items() if not inside.isdisjoint(node_ids)]
        if inside
        else []
    )
    return ways, inside.union(*(t.courses[way] for way in ways))


def zone_extracts(t):
    for zone in t.extract_zones:
        inside = {node.node_id for node in covered(zone, t.places.values())}
        ways, nodes = select_extract_elements(t, inside)
        yield from ((zone.zone_id, "node", node, node in inside) for node in nodes)
        yield from (
            (zone.zone_id, "way", way, inside.issuperset(t.courses[way]))
            for way in ways
        )


def tile_export(t):
    for tile, tile_nodes in group(t.places.values(), terms.tile).items():
        ids, lons, lats, _ = zip(*tile_nodes)
        ways, nodes = select_extract_elements(t, set(ids))
        yield *tile, len(tile_nodes), len(nodes) - len(tile_nodes), len(ways), min(
            lons
        ), min(lats), max(lons), max(lats)


def zone_length_by_class(t):
    segments = [
        (a, way, metres(a, b))
        for way, row in t.ways.items()
        for _, a, b in terms.get_line_segments(row.geom)
    ]
    by_start = group(segments, lambda segment: segment[0])
    classes = {way: t.tag(way, "highway") or "" for way in t.ways}
    for zone in t.extract_zones:
        zone_segments = [
            segment for start in covered(zone, by_start) for segment in by_start[start]
        ]
        total = sum(length for _, _, length in zone_segments)
        for highway, class_segments in group(
            zone_segments, lambda segment: classes[segment[1]]
        ).items():
            _, ways, lengths = zip(*class_segments)
            yield zone.zone_id, highway, len(set(ways)), sum(lengths), (
                sum(lengths) / total if total else None
            )


def node_degrees(t):
    way_counts = Counter(
        node for node_ids in t.courses.values() for node in set(node_ids)
    )
    for node in t.places:
        degree, in_degree, out_degree = (
            len(adjacency.get(node, ()))
            for adjacency in (t.neighbours, t.backward, t.onward)
        )
        yield node, degree, way_counts[node], in_degree, out_degree, [
            "isolated",
            "dead_end",
            "through",
            "junction",
        ][min(degree, 3)]


def way_shape_report(t):
    for way, node_ids in t.courses.items():
        path = t.stops[way]
        distinct_count = len(set(node_ids))
        if distinct_count == len(path):
            shape = ["empty", "single", "open"][min(distinct_count, 2)]
        else:
            shape = (
                "ring"
                if path[0] == path[-1] and distinct_count == len(path) - 1
                else "self_touching"
            )
        yield way, len(node_ids), distinct_count, len(node_ids) - len(path), float(
            t.length(path)
        ), shape


def duplicate_ways(t):
    linear_ways = sorted(way for way, path in t.stops.items() if len(path) > 1)
    for ways in group(
        linear_ways, lambda way: tuple(min(t.stops[way], t.stops[way][::-1]))
    ).values():
        yield from (
            (way, ways[0], len(ways), t.stops[way] != t.stops[ways[0]])
            for way in ways
            if len(ways) > 1
        )


def overlapping_edges(t):
    for edge, segments in t.edges.items():
        ways = {segment.way for segment in segments}
        directions = {
            (s.forward, s.backward) if s.a < s.b else (s.backward, s.forward)
            for s in segments
        }
        if len(ways) > 1:
            classes = {t.tag(way, "highway") for way in ways} - {None}
            yield *edge, len(ways), min(ways), t.metres(*edge), len(classes) > 1, len(
                directions
            ) > 1


def near_miss_dead_ends(t):
    node_index = LatitudeIndex(t.places[node] for node in t.neighbours)
    paths_by_node = group(
        ((node, path) for path in t.courses.values() for node in path),
        lambda pair: pair[0],
    )
    for dead_end in (
        t.places[node]
        for node, neighbours in t.neighbours.items()
        if len(neighbours) == 1
    ):
        same_way_nodes = {
            node_id for _, path in paths_by_node[dead_end.node_id] for node_id in path
        }
        candidates = [
            (distance, node.node_id)
            for node in node_index.around(dead_end, 1)
            if (distance := metres(dead_end, node)) <= 1
            and node.node_id not in same_way_nodes
        ]
        if candidates:
            yield dead_end.node_id, len(candidates), *terms.select_nearest(candidates)[
                ::-1
            ]


def geometry_drift(t):
    for way, row in t.ways.items():
        vertices, node_ids = terms.shape(row.geom).vertices, t.courses[way]
        distances = np.array(
            [
                [metres(vertex, t.places[node]) for node in set(node_ids)]
                for vertex in vertices
            ]
        )
        hausdorff_cm = (
            round(100 * max(distances.min(axis=0).max(), distances.min(axis=1).max()))
            if distances.size
            else None
        )
        yield way, len(vertices), float(terms.length(row.geom)), len(node_ids), float(
            t.length(node_ids)
        ), hausdorff_cm


def routing_edges(t):
    paths = {way: path for way, path in t.stops.items() if len(path) > 1}
    ref_counts = Counter(node for path in paths.values() for node in path)
    for way, path in paths.items():
        split_indices = [
            i
            for i, node in enumerate(path)
            if ref_counts[node] > 1 or i in (0, len(path) - 1)
        ]
        road_attrs = (
            t.tag(way, "oneway") != "-1",
            t.tag(way, "oneway") not in ("yes", "True"),
            t.tag(way, "highway"),
        )
        for seq, (first, last) in enumerate(zip(split_indices, split_indices[1:]), 1):
            yield way, seq, path[first], path[last], last - first, t.length(
                path[first : last + 1]
            ), *road_attrs


def junction_turns(t):
    def bearing(a, b):
        lat_a = math.radians(a.lat)
        lat_b = math.radians(b.lat)
        dlon = math.radians(b.lon - a.lon)
        north = math.cos(lat_a) * math.sin(lat_b) - math.sin(lat_a) * math.cos(
            lat_b
        ) * math.cos(dlon)
        return (
            None
            if a[1:3] == b[1:3]
            else math.degrees(math.atan2(math.sin(dlon) * math.cos(lat_b), north))
        )

    for via in (
        node
        for node, neighbours in t.neighbours.items()
        if node != 0 and len(neighbours) >= 3
    ):
        for from_node in t.backward[via]:
            for to_node in t.onward[via] - {from_node}:
                back_bearing, exit_bearing = (
                    bearing(t.places[via], t.places[other])
                    for other in (from_node, to_node)
                )
                yield from_node, via, to_node, (
                    None
                    if None in (back_bearing, exit_bearing)
                    else 180 - (180 - round(exit_bearing - back_bearing - 180)) % 360
                )


def simplify_ways(t):
    def douglas_peucker(points, first, last):
        a, b = points[first], points[last]
        interior = points[first + 1 : last]
        distances = [
            abs(
                p - a
                if a == b
                else p - a - min(1, max(0, ((p - a) / (b - a)).real)) * (b - a)
            )
            for p in interior
        ]
        if not distances or max(distances) <= 0.00001799:
            return []
        farthest = first + 1 + distances.index(max(distances))
        return [
            farthest,
            *douglas_peucker(points, first, farthest),
            *douglas_peucker(points, farthest, last),
        ]

    ref_counts = Counter(node for path in t.stops.values() for node in path)
    for way, path in t.stops.items():
        points = [complex(t.places[node].lon, t.places[node].lat) for node in path]
        anchors = [
            i
            for i, node in enumerate(path)
            if i in (0, len(path) - 1)
            or ref_counts[node] > 1
            or terms.get_non_null_tags(t.places[node].tags)
        ]
        retained = anchors + [
            i
            for first, last in zip(anchors, anchors[1:])
            for i in douglas_peucker(points, first, last)
        ]
        if path:
            yield way, len(path), len(retained), commas(
                path[i] for i in sorted(retained)
            )


def top_tag_values(t):
    tags = [
        (kind, *tag)
        for kind, _, tags in _get_element_tags(t)
        for tag in terms.exported(tags)
    ]
    for key, key_tags in group(tags, lambda tag: tag[:2]).items():
        ranked = sorted(
            Counter(tag[2] for tag in key_tags).items(),
            key=lambda item: (-item[1], item[0]),
        )
        yield from (
            (*key, rank, value, n, n / len(key_tags))
            for rank, (value, n) in enumerate(ranked[:10], 1)
        )


def tag_rules(t):
    baskets = [
        {f"{key}={value}" for key, value in terms.exported(way.tags)}
        for way in t.stored_ways
    ]
    min_support = max(2, len(baskets) / 100)
    item_counts = Counter(item for basket in baskets for item in basket)
    baskets = [
        sorted(item for item in basket if item_counts[item] >= min_support)
        for basket in baskets
    ]
    support = Counter(
        itemset
        for basket in baskets
        for size in range(len(basket))
        for itemset in combinations(basket, size + 1)
    )
    for itemset, n in support.items():
        for consequent in itemset if len(itemset) > 1 and n >= min_support else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            if n / support[antecedent] >= 0.5:
                yield "|".join(antecedent), consequent, n, n / support[
                    antecedent
                ], n / support[antecedent] / (item_counts[consequent] / len(baskets))
