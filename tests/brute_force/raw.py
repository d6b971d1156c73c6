"""Reference implementations of the jobs that process raw ways and points."""

import math
import struct
from collections import Counter
from fractions import Fraction

import numpy as np

from tests.brute_force import terms
from tests.brute_force.tables import (
    ReferenceTopology,
    LatitudeIndex,
    validate_and_link_way,
)
from tests.brute_force.terms import commas, group, metres, shape


def list_element_rows(
    nodes,
    ways,
    format_tags=lambda tags: terms.joined(terms.get_round_trip_tags(tags)),
    format_coord=terms.ten_decimals,
):
    """Return one row per OSM file element, given nodes as {id: (location, tags)} and ways as {id: (refs, tags)}."""
    rows = [
        (
            "node",
            id_,
            format_coord(location.lat),
            format_coord(location.lon),
            None,
            format_tags(tags),
        )
        for id_, (location, tags) in sorted(nodes.items())
    ]
    rows += [
        ("way", id_, None, None, commas(refs), format_tags(tags))
        for id_, (refs, tags) in sorted(ways.items())
    ]
    return [(seq, *row) for seq, row in enumerate(rows, 1)]


def get_osm_elements(topology):
    nodes = {
        node: (location, topology.node_tags(node))
        for node, location in topology.nodes.items()
    }
    return nodes, {
        way: ([link.node_id for link in links], topology.sound[way].tags)
        for way, links in topology.by_way.items()
    }


def convert_to_osm_xml(t):
    return list_element_rows(*get_osm_elements(t.built))


def convert_binary_ways(t):
    return list_element_rows(
        *get_osm_elements(
            ReferenceTopology(t.binary_ways, resolution=5, prime=180000017)
        ),
        lambda tags: len(terms.exported(tags)),
    )


def convert_after_stop(t):
    rows = list_element_rows(
        *get_osm_elements(t.built), lambda tags: len(terms.exported(tags))
    )
    return [
        (kind, id_, len(refs.split(",")) if refs else 0, tag_count)
        for _, kind, id_, _, _, refs, tag_count in rows
    ]


def build_topology(t):
    for link in t.built.links:
        node = t.built.nodes[link.node_id]
        tags = t.built.node_tags(link.node_id)
        formatted_tags = tags and terms.joined(
            sorted(terms.get_non_null_tags(tags).items())
        )
        yield *link[:3], t.built.sound[
            link.way_id
        ].arc_uuid.lower(), link.lon, link.lat, node.lon, node.lat, formatted_tags


def compute_node_usage(topology):
    return [
        (
            node,
            location.lon,
            location.lat,
            len(topology.by_node[node]),
            len(topology.users[node]),
        )
        for node, location in topology.nodes.items()
    ]


def build_from_dumps(t):
    for row in compute_node_usage(t.built):
        tags = t.built.node_tags(row[0])
        yield *row, tags and len(terms.get_non_null_tags(tags))


def merge_two_sources(t):
    first = t.built
    second = ReferenceTopology(t.binary_ways)
    for node, location in (second.nodes | first.nodes).items():
        yield node, location.lon, location.lat, len(first.users.get(node, ())), len(
            second.users.get(node, ())
        )


def accepted_ways(t):
    for way, row in t.built.sound.items():
        stored_values = (
            row.arc_uuid and row.arc_uuid.lower(),
            row.geom,
            "{}" if row.tags is None else row.tags,
        )
        yield way, *stored_values, *terms.layers(row.tags)[::-1], len(
            t.built.by_way.get(way, ())
        )


def explode_way_vertices(t):
    for row in t.input_ways:
        for position, vertex in enumerate(shape(row.geom).vertices, 1):
            yield row.osm_id, shape(row.geom).kind, position, ".".join(
                map(str, vertex.path)
            ), vertex.lon, vertex.lat


def decode_binary_geometry(t):
    for row in t.binary_ways:
        geometry = shape(row.geom)
        if not geometry.vertices:
            yield row.osm_id, geometry.status, None, None, None, None, None
        for position, vertex in enumerate(geometry.vertices, 1):
            yield row.osm_id, "ok", geometry.kind, geometry.srid, position, vertex.lon, vertex.lat


def join_vertices_to_ways(t):
    ways_by_uuid = group(
        [
            way
            for way in t.input_ways
            if way.arc_uuid is not None and terms.layers(way.tags)
        ],
        lambda way: way.arc_uuid.lower(),
    )
    links = set()
    for vertex in t.arc_vertices:
        position = (vertex.path or [None])[0] or 0
        if (
            vertex.arc_uuid is not None
            and position >= 1
            and terms.is_valid_coordinate(vertex.lon, vertex.lat)
        ):
            for way in ways_by_uuid[vertex.arc_uuid.lower()]:
                layer = terms.layers(way.tags)[position > 1]
                links.add(
                    (
                        way.osm_id,
                        way.arc_uuid.lower(),
                        position,
                        layer,
                        terms.node_id(vertex, layer),
                        vertex.lon,
                        vertex.lat,
                    )
                )
    return [link for link in links if -(2**63) <= link[4] < 2**63]


def fine_resolution_nodes(t):
    topology = ReferenceTopology(
        t.input_ways, t.input_points, resolution=7, prime=10_000_019
    )
    return [
        (*row[:4], len(topology.points.get(row[0], ())))
        for row in compute_node_usage(topology)
    ]


def rejected_inputs(t):
    for row, row_count in Counter(t.input_ways).items():
        if row in t.built.faults:
            yield "way", row.osm_id, row.geom, row.tags, t.built.faults[row], row_count
    for row, row_count in Counter(t.input_points).items():
        if terms.point_key(row.geom) is None:
            reason = {"bad": "bad_geometry", "ok": "not_point"}.get(
                shape(row.geom).status, "no_geometry"
            )
            yield "point", None, row.geom, row.tags, reason, row_count


def key_violations(t):
    uuid_way_pairs = {
        (row.arc_uuid.lower(), row.osm_id)
        for row in t.input_ways
        if row.arc_uuid is not None
    }
    links = (link for row in t.input_ways for link in validate_and_link_way(row)[1])
    for rule, keys, max_count in (
        ("repeated_way_id", (row.osm_id for row in t.input_ways), 1),
        ("null_uuid", (row.osm_id for row in t.input_ways if row.arc_uuid is None), 0),
        ("shared_uuid", (uuid for uuid, _ in uuid_way_pairs), 1),
        (
            "repeated_link",
            (f"{link.way_id}/{link.node_id}/{link.position}" for link in links),
            1,
        ),
    ):
        yield from (
            (rule, str(key), n) for key, n in Counter(keys).items() if n > max_count
        )


def way_shared_nodes(t):
    for way, links in t.built.by_way.items():
        refs = [link.node_id for link in links]
        yield way, commas(refs), len(set(refs)), sum(
            len(t.built.users[node]) > 1 for node in set(refs)
        )


def node_id_collisions(t):
    for node, links in t.built.by_node.items():
        layers, xs, ys = zip(*{(link.layer, link.x, link.y) for link in links})
        cause = (
            "zero_layer"
            if 0 in layers
            else "cross_layer" if len(set(layers)) > 1 else "same_layer"
        )
        if len(layers) > 1:
            yield node, len(layers), len(links), len(t.built.users[node]), cause, max(
                xs
            ) - min(xs), max(ys) - min(ys)


def resolution_sweep(t):
    for resolution in (3, 4, 5, 6):
        topology = ReferenceTopology(
            t.input_ways, t.input_points, resolution=resolution
        )
        shared_nodes = {
            node for node, way_ids in topology.users.items() if len(way_ids) > 1
        }
        collapsed_count = sum(
            a.node_id == b.node_id
            for links in topology.by_way.values()
            for a, b in zip(links, links[1:])
        )
        isolated_count = sum(
            all(link.node_id not in shared_nodes for link in links)
            for links in topology.by_way.values()
        )
        matched_count = sum(
            len(points)
            for key, points in topology.points.items()
            if key in topology.nodes
        )
        yield resolution, len(topology.links), len(topology.nodes), len(
            shared_nodes
        ), collapsed_count, isolated_count, matched_count


def prime_sweep(t):
    for prime in (1000003, 8005121, 10000019, 180000017):
        topology = ReferenceTopology(t.input_ways, prime=prime)
        cell_counts = Counter(
            node_cell[0]
            for node_cell in {
                (link.node_id, link.x, link.y, link.layer)
                for link in topology.links
                if link.layer
            }
        )
        overflow_count = list(topology.faults.values()).count("id_overflow")
        collision_count = sum(n > 1 for n in cell_counts.values())
        yield prime, overflow_count, cell_counts.total(), len(
            cell_counts
        ), collision_count, min(cell_counts, default=None), max(
            cell_counts, default=None
        )


def snap_displacement(t):
    for way, links in t.built.by_way.items():
        pairs = [(link, t.built.nodes[link.node_id]) for link in links]
        displacements = [metres(*pair) for pair in pairs]
        moved_count = sum(
            (link.lon, link.lat) != (node.lon, node.lat) for link, node in pairs
        )
        yield way, len(links), moved_count, sum(
            distance > 1 for distance in displacements
        ), max(displacements)


def layer_separations(t):
    for cell, links in group(t.built.links, lambda link: (link.x, link.y)).items():
        layers = sorted({link.layer for link in links})
        if len(layers) > 1:
            top_way_id = min(link.way_id for link in links if link.layer == layers[-1])
            yield *cell, commas(layers), len(
                {link.way_id for link in links}
            ), top_way_id


def layer_end_gaps(t):
    links_by_cell = group(t.built.links, lambda link: (link.x, link.y))
    for way, links in t.built.by_way.items():
        for end in (
            end for end in {links[0], links[-1]} if len(t.built.users[end.node_id]) == 1
        ):
            if other_links := [
                link
                for link in links_by_cell[end.x, end.y]
                if link.way_id != way and link.layer != end.layer
            ]:
                way_count = len({link.way_id for link in other_links})
                yield way, end.position, end.layer, end.node_id, way_count, other_links[
                    0
                ].way_id, other_links[0].layer


def point_match_report(t):
    cells = {(link.x, link.y) for link in t.built.links}
    for row, row_count in Counter(t.input_points).items():
        key = terms.point_key(row.geom)
        if key is None:
            status = "unusable"
        elif key in t.built.nodes:
            status = "applied" if t.built.points[key][0] == row else "outranked"
        else:
            status = (
                "other_layer"
                if tuple(map(terms.cell, shape(row.geom).vertices[0][1:])) in cells
                else "no_node"
            )
        yield row.geom, row.tags, row_count, key, status


def _count_points_by_location(t):
    return Counter(
        shape(row.geom).vertices[0]
        for row in t.input_points
        if terms.point_key(row.geom) is not None
    )


def nearest_node_for_points(t):
    node_index = LatitudeIndex(t.built.nodes.values())
    for location, count in _count_points_by_location(t).items():
        if terms.node_id(location) not in t.built.nodes:
            candidates = [
                (distance, node.node_id)
                for node in node_index.around(location, 25)
                if (distance := metres(location, node)) <= 25
            ]
            yield location.lon, location.lat, count, *(
                terms.select_nearest(candidates)[::-1] if candidates else (None, None)
            )


def _build_segment_index(topology):
    segments = [
        (way, *segment)
        for way in sorted(topology.by_way)
        for segment in terms.get_line_segments(topology.sound[way].geom)
    ]
    endpoints = np.array([[a[1:], b[1:]] for _, _, a, b in segments]).reshape(-1, 2, 2)
    (west, south), (east, north) = (
        endpoints.min(axis=1).T.copy(),
        endpoints.max(axis=1).T.copy(),
    )

    def query_bbox(min_lon, min_lat, max_lon, max_lat):
        return (
            segments[i]
            for i in np.flatnonzero(
                (west <= max_lon)
                & (east >= min_lon)
                & (south <= max_lat)
                & (north >= min_lat)
            )
        )

    return segments, query_bbox


def locate_points_on_ways(t):
    _, query_bbox = _build_segment_index(t.built)
    for _, lon, lat in _count_points_by_location(t):
        scale, candidates = math.cos(math.radians(lat)), []
        for way, position, *endpoints in query_bbox(
            lon - 0.001 / scale, lat - 0.001, lon + 0.001 / scale, lat + 0.001
        ):
            a, b = (
                111195 * complex((end.lon - lon) * scale, end.lat - lat)
                for end in endpoints
            )
            distance = abs(
                a if a == b else a + min(1, max(0, (-a / (b - a)).real)) * (b - a)
            )
            if distance <= 25:
                candidates.append((distance, way, position))
        yield lon, lat, *(
            (
                *terms.select_nearest(candidates, 0.001)[1:],
                round(100 * min(candidates)[0]),
            )
            if candidates
            else (None, None, None)
        )


def find_crossings(topology):
    """Yield unnoded crossings between ways on the same layer, using exact arithmetic for the intersection test."""
    segments, query_bbox = _build_segment_index(topology)

    def cross_product(p, q, r):
        px, py, qx, qy, rx, ry = map(Fraction, (*p[1:], *q[1:], *r[1:]))
        return (qx - px) * (ry - py) - (qy - py) * (rx - px)

    def get_cells(*endpoints):
        return {(terms.cell(end.lon), terms.cell(end.lat)) for end in endpoints}

    layers = {way: terms.layers(topology.sound[way].tags)[1] for way in topology.by_way}
    for way, position, a, b in segments:
        for other_way, other_position, c, d in query_bbox(
            min(a.lon, b.lon), min(a.lat, b.lat), max(a.lon, b.lon), max(a.lat, b.lat)
        ):
            if (
                way < other_way
                and layers[way] == layers[other_way]
                and not get_cells(a, b) & get_cells(c, d)
            ):
                if (
                    cross_product(a, b, c) * cross_product(a, b, d) < 0
                    and cross_product(c, d, a) * cross_product(c, d, b) < 0
                ):
                    fraction = float(
                        cross_product(c, d, a)
                        / (cross_product(c, d, a) - cross_product(c, d, b))
                    )
                    lon = a.lon + fraction * (b.lon - a.lon)
                    lat = a.lat + fraction * (b.lat - a.lat)
                    yield way, position, other_way, other_position, layers[
                        way
                    ], lon, lat


def unnoded_crossings(t):
    return find_crossings(t.built)


def match_ways_between_sources(t):
    def summarise_ways(topology):
        measured = (
            (way, shape(row.geom).vertices, terms.length(row.geom))
            for way, row in topology.sound.items()
        )
        return [
            (way, vertices[0], vertices[-1], length)
            for way, vertices, length in measured
            if length > 0
        ]

    base_ways = summarise_ways(t.built)
    directed_ways = [(*way, False) for way in base_ways] + [
        (way, last, first, length, True) for way, first, last, length in base_ways
    ]
    directed_ways = LatitudeIndex(directed_ways, lambda way: way[1].lat)
    for way, first, last, length in summarise_ways(ReferenceTopology(t.binary_ways)):
        matches = [
            (metres(first, start) + metres(last, end), other_way, is_reversed)
            for other_way, start, end, other_length, is_reversed in directed_ways.around(
                first, 5
            )
            if max(metres(first, start), metres(last, end)) <= 5
            and min(length, other_length) >= 0.9 * max(length, other_length)
        ]
        distance, other_way, is_reversed = (
            terms.select_nearest(matches) if matches else (None, None, None)
        )
        yield way, len(
            {match[1] for match in matches}
        ), other_way, is_reversed, distance


def tag_key_profile(t):
    for source, rows in (("way", t.input_ways), ("point", t.input_points)):
        for key, tags in group(
            (tag for row in rows for tag in (terms.tag_object(row.tags) or {}).items()),
            lambda tag: tag[0],
        ).items():
            values = [value for _, value in tags]
            types = Counter(map(type, values))
            type_counts = (
                types[type(None)],
                types[str],
                types[int] + types[float],
                types[bool],
                types[list] + types[dict],
            )
            yield source, key, len(values), *type_counts, values.count(""), len(
                set(map(terms.text, values)) - {None}
            )


def preflight_ways(t):
    def get_cell(link):
        return terms.cell(link.lon, 5), terms.cell(link.lat, 5)

    topology = ReferenceTopology(
        t.input_ways, resolution=5, prime=1000003, layer_key="level"
    )
    issue_counts = Counter(
        (row.osm_id, reason) for row, reason in topology.faults.items()
    )
    links_by_cell = group(topology.links, get_cell)
    issue_counts.update(
        (way, "unlinked") for way in topology.sound if way not in topology.by_way
    )
    for way, links in topology.by_way.items():
        for prev_link, link in zip([None, *links], links):
            is_unshared = topology.users[link.node_id] == {way}
            overlaps_other_layer = any(
                other.way_id != way and other.layer != link.layer
                for other in links_by_cell[get_cell(link)]
            )
            issue_counts[way, "collision"] += (
                len(
                    {
                        (get_cell(other), other.layer)
                        for other in topology.by_node[link.node_id]
                    }
                )
                > 1
            )
            issue_counts[way, "collapsed"] += (
                prev_link is not None and prev_link.node_id == link.node_id
            )
            issue_counts[way, "layer_gap"] += (
                link in (links[0], links[-1]) and is_unshared and overlaps_other_layer
            )
        issue_counts[way, "isolated"] = len(links) * all(
            topology.users[link.node_id] == {way} for link in links
        )
    return [(*key, n) for key, n in issue_counts.items() if n]


def parts(t):
    """Yield (way ID, part number, node refs, relation type, role) for each part of every linked way."""
    for way, links in t.built.by_way.items():
        geom = t.built.sound[way].geom
        pairs_by_path = group(
            zip(shape(geom).vertices, links), lambda pair: pair[0].path[:-1]
        )
        polygons = [
            path[:-1] if path and path[:-1] in terms.polygon_paths(geom) else None
            for path in pairs_by_path
        ]
        relation_type = (
            None
            if len(pairs_by_path) == 1
            else "collection" if None in polygons else "multipolygon"
        )
        for index, pairs in enumerate(pairs_by_path.values()):
            role = (
                ("inner" if polygons[index] in polygons[:index] else "outer")
                if relation_type == "multipolygon"
                else None
            )
            yield way, index + 1, commas(
                link.node_id for _, link in pairs
            ), relation_type, role


def resume_conversion(t):
    return [
        (kind, id_, refs, 0) for _, kind, id_, _, _, refs, _ in convert_to_osm_xml(t)
    ]


def convert_dumps(topology):
    def to_ewkb_hex(location):
        return (
            struct.pack("<BIIdd", 1, 0x20000001, 4326, location.lon, location.lat)
            .hex()
            .upper()
        )

    for link in topology.links:
        tags = topology.node_tags(link.node_id)
        uuid = topology.sound[link.way_id].arc_uuid.lower()
        formatted_tags = tags and terms.joined(
            sorted(terms.get_non_null_tags(tags).items())
        )
        yield *link[:3], uuid, to_ewkb_hex(link), to_ewkb_hex(
            topology.nodes[link.node_id]
        ), formatted_tags
