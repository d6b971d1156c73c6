"""In-memory copies of a folder's Parquet tables, with derived links, node sequences and edges."""

from bisect import bisect_left, bisect_right
from collections import Counter, namedtuple
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.brute_force import terms

Way = namedtuple("Way", "osm_id arc_uuid geom tags")
Link = namedtuple("Link", "way_id position node_id lon lat layer x y")
Segment = namedtuple("Segment", "way a b forward backward")


def validate_and_link_way(row, layer_key="topo:layer", **grid):
    """Validate a way row independently of other rows and return (error code or None, links)."""
    geometry = terms.shape(row.geom)
    layers = terms.layers(row.tags, layer_key)
    if geometry.status == "bad" or layers is None:
        return "bad_geometry" if geometry.status == "bad" else "bad_layer", []
    links = []
    for position, vertex in enumerate(geometry.vertices, 1):
        layer = layers[position > 1]
        cell = (int(terms.cell(vertex.lon)), int(terms.cell(vertex.lat)))
        links.append(
            Link(
                row.osm_id,
                position,
                terms.node_id(vertex, layer, **grid),
                *vertex[1:],
                layer,
                *cell,
            )
        )
    if any(not -(2**63) <= link.node_id < 2**63 for link in links):
        return "id_overflow", []
    return None, links if row.arc_uuid is not None else []


class ReferenceTopology:
    """Reference topology built from raw way and point rows."""

    def __init__(self, ways, points=(), **grid):
        distinct_ways = set(ways)
        rows_per_id = Counter(row.osm_id for row in distinct_ways)
        self.faults, self.sound, self.by_way = {}, {}, {}
        for row in distinct_ways:
            error, links = (
                ("duplicate_id", [])
                if rows_per_id[row.osm_id] > 1
                else validate_and_link_way(row, **grid)
            )
            if error:
                self.faults[row] = error
            else:
                self.sound[row.osm_id] = row
            if links:
                self.by_way[row.osm_id] = links
        self.links = sorted(link for links in self.by_way.values() for link in links)
        self.by_node = dict(terms.group(self.links, lambda link: link.node_id))
        self.nodes = {node: links[0] for node, links in self.by_node.items()}
        self.users = {
            node: {link.way_id for link in links}
            for node, links in self.by_node.items()
        }
        ranked_points = sorted(
            set(points),
            key=lambda point: (point.tags is None, point.tags or "", point.geom or ""),
        )
        self.points = dict(
            terms.group(
                ranked_points, lambda point: terms.point_key(point.geom, **grid)
            )
        )

    def node_tags(self, node):
        return self.points[node][0].tags or "{}" if node in self.points else None


class LatitudeIndex:
    """Spatial index that limits candidates to a latitude band to avoid an all-pairs search."""

    def __init__(self, items, lat=lambda item: item.lat):
        self.items = sorted(items, key=lat)
        self.lats = [lat(item) for item in self.items]

    def around(self, point, radius_m):
        dlat = radius_m / 111000
        return self.items[
            bisect_left(self.lats, point.lat - dlat) : bisect_right(
                self.lats, point.lat + dlat
            )
        ]


@cache
class ReferenceTables:
    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple("Row", table.column_names)
        setattr(self, name, [row_type(**row) for row in table.to_pylist()])
        return getattr(self, name)

    @cached_property
    def built(self):
        return ReferenceTopology(self.input_ways, self.input_points)

    @cached_property
    def ways(self):
        return {way.way_id: way for way in self.stored_ways}

    @cached_property
    def nodes(self):
        return {node.node_id: node for node in self.stored_nodes}

    @cached_property
    def places(self):
        return {
            node.node_id: node
            for node in self.stored_nodes
            if terms.is_valid_coordinate(node.lon, node.lat)
        }

    @cached_property
    def links_by_way(self):
        return terms.group(
            sorted(self.stored_links, key=lambda link: (link.position, link.node_id)),
            lambda link: link.way_id,
        )

    def _lists(self, nodes):
        return {
            way: [
                link.node_id
                for link in self.links_by_way.get(way, [])
                if link.node_id in nodes
            ]
            for way in self.ways
        }

    @cached_property
    def refs(self):
        return {way: refs for way, refs in self._lists(self.nodes).items() if refs}

    @cached_property
    def courses(self):
        return self._lists(self.places)

    @cached_property
    def stops(self):
        """Each way's ordered ids of nodes with valid coordinates, with consecutive duplicates removed."""
        return {
            way: [b for a, b in zip([None, *ids], ids) if a != b]
            for way, ids in self.courses.items()
        }

    def tag(self, way, key):
        return terms.get_non_null_tags(self.ways[way].tags).get(key)

    @cached_property
    def segments(self):
        return [
            Segment(
                way,
                a,
                b,
                self.tag(way, "oneway") != "-1",
                self.tag(way, "oneway") not in ("yes", "True"),
            )
            for way, path in self.stops.items()
            for a, b in zip(path, path[1:])
        ]

    @cached_property
    def edges(self):
        return terms.group(
            self.segments,
            lambda segment: (min(segment.a, segment.b), max(segment.a, segment.b)),
        )

    @cached_property
    def neighbours(self):
        edges_by_node = terms.group(
            [*self.edges, *((b, a) for a, b in self.edges)], lambda edge: edge[0]
        )
        return {
            node: {neighbour for _, neighbour in edges}
            for node, edges in edges_by_node.items()
        }

    @cached_property
    def onward(self):
        successors = {node: set() for node in self.neighbours}
        for segment in self.segments:
            if segment.forward:
                successors[segment.a].add(segment.b)
            if segment.backward:
                successors[segment.b].add(segment.a)
        return successors

    @cached_property
    def backward(self):
        return {
            node: {src for src in neighbours if node in self.onward[src]}
            for node, neighbours in self.neighbours.items()
        }

    def metres(self, a, b):
        return terms.metres(self.places[a], self.places[b])

    def length(self, nodes):
        return sum(self.metres(a, b) for a, b in zip(nodes, nodes[1:]))
