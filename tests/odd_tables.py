"""Generators for small tables of edge-case rows. All names, locations and malformed strings are synthetic."""

import math
import random
import struct
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import terms

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_WAY_FIELDS = {
    "osm_id": pa.int64(),
    "arc_uuid": pa.string(),
    "geom": pa.string(),
    "tags": pa.string(),
}
_POINT_FIELDS = {"geom": pa.string(), "tags": pa.string()}
_COORDINATE_FIELDS = {"lon": pa.float64(), "lat": pa.float64()}
_EDIT_FIELDS = {
    "edit_id": pa.int64(),
    "edited_at": _TIMESTAMP_TYPE,
    "received_at": _TIMESTAMP_TYPE,
}
SCHEMAS = {
    "input_ways": _WAY_FIELDS,
    "input_points": _POINT_FIELDS,
    "binary_ways": _WAY_FIELDS | {"geom": pa.binary()},
    "arc_vertices": {"arc_uuid": pa.string(), "path": pa.list_(pa.int32())}
    | _COORDINATE_FIELDS,
    "way_edits": _EDIT_FIELDS
    | {"editor": pa.string(), "op": pa.string()}
    | _WAY_FIELDS,
    "stored_nodes": {"node_id": pa.int64()}
    | _COORDINATE_FIELDS
    | {"tags": pa.string()},
    "stored_ways": {"way_id": pa.int64(), "arc_uuid": pa.string()} | _POINT_FIELDS,
    "stored_links": {
        "way_id": pa.int64(),
        "node_id": pa.int64(),
        "position": pa.int32(),
        "arc_uuid": pa.string(),
    }
    | _COORDINATE_FIELDS,
    "point_edits": _EDIT_FIELDS | _POINT_FIELDS,
    "extract_zones": {
        "zone_id": pa.int64(),
        "zone_name": pa.string(),
        "geom": pa.string(),
    },
}
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

NON_OBJECT_TAGS = [
    None,
    None,
    "",
    "null",
    "[1]",
    '"text"',
    '{"cut": ',
    '{"a": 1} trailing',
    "{'single': 1}",
]
EDGE_CASE_TAGS = [
    '"note": ""',
    '"note": " "',
    r'"note": "\""',
    r'"note": "a &amp; <b> \"c\" \u0007\t\r\n\\"',
    r'"say \"hi\" & <go>": true',
    '"flag": "true"',
    '"größe": 1.50',
    '"zero": 0',
    '"big": 9007199254740993',
    '"small": 0.0001',
    '"sign": "🚧"',
    '"illegal": "a\uffffb"',
    '"gone": null',
    '"twice": 1, "twice": 2',
    '"nested": {"z": null, "y": [null, {"x": null, "w": "🚧"}], "a": false}',
    '"": "no key"',
]
LAYERS = [
    "0",
    '"0"',
    "2",
    '" +2 "',
    "-1",
    "null",
    "1.0",
    '"bridge"',
    "4000000000",
    "2000000000",
    "300",
]
BAD_GEOMS = [
    None,
    "",
    "LINESTRING EMPTY",
    "LINESTRING(1 47,2",
    "LINE(1 47,2 47)",
    "POINT(500000 5200000)",
    "POINT(NaN 1)",
]


def write_tables(folder, **tables):
    """Write one Parquet file per table to `folder`. Tables that are not passed in are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), f"{folder}/{name}.parquet"
        )
    return str(folder)


def format_coordinates(points):
    return ",".join(f"{lon!r} {lat!r}" for lon, lat in points)


def wkb(type_code, body, byte_order="<", iso=0, flags=0):
    """Encode a geometry as WKB. Depending on `type_code`, `body` is a point, points, rings or encoded members."""
    extra_ordinates = [7.5] * ([0, 1, 1, 2][iso] + (flags >> 31) + (flags >> 30 & 1))

    def encode_sequence(items, encode):
        return struct.pack(byte_order + "I", len(items)) + b"".join(map(encode, items))

    def encode_point(point):
        return struct.pack(
            byte_order + "d" * (2 + len(extra_ordinates)), *point, *extra_ordinates
        )

    header = struct.pack(
        byte_order + "BI", byte_order == "<", flags | type_code + 1000 * iso
    ) + struct.pack(byte_order + "i", 4326) * (flags >> 29 & 1)
    encode_member = {
        2: encode_point,
        3: lambda ring: encode_sequence(ring, encode_point),
    }.get(type_code, bytes)
    return header + (
        encode_point(body) if type_code == 1 else encode_sequence(body, encode_member)
    )


class RandomStreetGrid:
    """Generator of random streets on a jittered grid."""

    def __init__(self, seed, lon, lat, side):
        self.random = random.Random(seed)
        self.side = side
        self.corners = {
            (column, row): self.near(
                (lon + 0.0009 * (column - side / 2), lat + 0.0006 * (row - side / 2)),
                1e-4,
            )
            for column in range(side)
            for row in range(side)
        }

    def chance(self, probability):
        return self.random.random() < probability

    def near(self, point, jitter_degrees):
        lon, lat = (
            value + self.random.uniform(-jitter_degrees, jitter_degrees)
            for value in point
        )
        return round((lon + 180) % 360 - 180, 7), round(lat, 7)

    def spot(self):
        return self.near(
            self.random.choice(list(self.corners.values())),
            self.random.choice([0, 0, 0, 4e-7, 1e-5, 3e-4]),
        )

    def street(self):
        column, row = self.random.randrange(self.side), self.random.randrange(self.side)
        points = [self.corners[column, row]]
        for _ in range(self.random.choice([0, 1, 1, 1, 2, 2, 4])):
            column, row = (
                min(max(i + self.random.choice([-1, 0, 1]), 0), self.side - 1)
                for i in (column, row)
            )
            corner = self.corners[column, row]
            if abs(corner[0] - points[-1][0]) < 1 and self.chance(0.5):
                for fraction in (0.3, 0.5):
                    points.append(
                        self.near(
                            [
                                a + fraction * (b - a)
                                for a, b in zip(points[-1], corner)
                            ],
                            4e-5,
                        )
                    )
            points.append(
                self.near(corner, self.random.choice([0, 0, 0, 0, 4e-7, 5e-6]))
            )
        return points

    def tags(self, road=True):
        if self.chance(0.1):
            return self.random.choice(NON_OBJECT_TAGS)
        road_tags = {
            "highway": (
                0.8,
                ['"residential"'] * 6
                + ['"service"'] * 4
                + ['"primary"', '"Primary"', '""', "null"],
            ),
            "oneway": (0.4, ['"yes"', "true", '"-1"', "-1", '"true"', "false"]),
            "maxspeed": (0.5, ["30", '"30"', '"50"', '"30 mph"', "0", '"050"']),
            "topo:layer": (0.2, LAYERS[:6] * 3 + LAYERS),
            "topo:layer:start": (0.15, ["1"] * 20 + LAYERS),
        }
        choices = (
            road_tags
            if road
            else {
                "amenity": (0.3, ['"depot"', '"Depot"']),
                "ref": (0.5, ['"a"', '"b"', "null", "7"]),
            }
        )
        members = [
            f'"{key}": {self.random.choice(values)}'
            for key, (prob, values) in choices.items()
            if self.chance(prob)
        ]
        return (
            "{"
            + ", ".join(
                members
                + self.random.sample(EDGE_CASE_TAGS, self.random.choice([0, 0, 1, 3]))
            )
            + "}"
        )

    def text_geom(self, points):
        line = format_coordinates(points)
        first = format_coordinates(points[:1])
        edge_cases = [
            f" srid=4326 ; linestring z ( {line.replace(',', ' 5 ,\n')} 5e0 ) ",
            f"SRID=4326; LINESTRING ( {line.replace(',', ', ')}) ",
            f"POLYGON(({line},{first}),({format_coordinates(self.street())}))",
            f"MULTILINESTRING(({line}),EMPTY,({format_coordinates(self.street())}))",
            f"MULTIPOINT({line})",
            f"GEOMETRYCOLLECTION(POINT EMPTY,GEOMETRYCOLLECTION(POINT({first}),MULTIPOLYGON((({line})))))",
            "LINESTRING(0 0,0 0)",
            self.random.choice(BAD_GEOMS),
        ]
        return (
            self.random.choice(edge_cases)
            if self.chance(0.25)
            else f"LINESTRING({line})"
        )

    def binary_geom(self, points):
        byte_order = self.random.choice("<>")
        dialect = self.random.choice(
            [{}, {"iso": 1}, {"iso": 3}, {"flags": 0x20000000}, {"flags": 0xE0000000}]
        )
        line = wkb(2, points, byte_order, **dialect)
        empty_point = wkb(1, (math.nan, math.nan))
        edge_cases = [
            wkb(3, [points, points[::-1]], byte_order),
            wkb(7, [empty_point, wkb(5, [line], ">")]),
            empty_point,
        ]
        invalid_geoms = [
            None,
            b"",
            line[:-3],
            line + b"\0",
            wkb(99, []),
            wkb(2, [(181, 0)]),
            wkb(2, []),
        ]
        return (
            self.random.choice(edge_cases * 3 + invalid_geoms)
            if self.chance(0.35)
            else line
        )

    def point_geom(self, point):
        edge_cases = [
            *BAD_GEOMS,
            "POINT EMPTY",
            "POINT(0 0)",
            f"MULTIPOINT({format_coordinates([point])})",
            f"point zm({format_coordinates([point])} 1 2)",
        ]
        return (
            self.random.choice(edge_cases)
            if self.chance(0.15)
            else f"POINT({format_coordinates([point])})"
        )

    def uuid(self):
        text = f"{self.random.randrange(400):08x}-aaaa-4bbb-8ccc-dddddddddddd"
        return None if self.chance(0.05) else text.upper() if self.chance(0.2) else text

    def with_copies(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 10) + rows[:1] * 8
        return self.random.sample(rows, len(rows))

    def stamps(self, count):
        for edit_id in self.random.sample(range(-5, 2 * count), count):
            edited_at = START_TIME + timedelta(
                seconds=600 * self.random.randrange(count),
                microseconds=self.random.choice([0, 0, 1, 300_500_000]),
            )
            yield edit_id, edited_at, edited_at + timedelta(
                seconds=self.random.choice([0, 5, 600, 600.5, 40_000, 250_000])
            )


def _generate_raw_tables(grid, size):
    choice, streets = grid.random.choice, [grid.street() for _ in range(size)]
    streets += [street[::step] for step in (1, -1) for street in streets[: size // 15]]
    ids = grid.random.sample([*range(-10, 3 * size), 2**40], len(streets))
    ways = [
        (id_, grid.uuid(), grid.text_geom(street), grid.tags())
        for id_, street in zip(ids, streets)
    ]
    ways += [(id_, uuid, geom, None) for id_, uuid, geom, _ in ways[5:8]]
    ways += [
        (2**41, "u", "LINESTRING(2 51,-2 48)", None),
        (2**41 + 1, "u", "POINT(2.000001 42.994879)", None),
    ]
    jittered = [
        [grid.near(point, 2e-5) for point in choice(streets)][:: choice([1, -1])]
        for _ in range(size // 4)
    ]
    paths = [[1], [1], [2], [3], [2, 1], [0], [], None, [None]]
    edited_ids = (
        [ids[0]] * (size // 4)
        + ids[: size // 3]
        + [10**6 + i for i in range(size // 8)]
    )
    editors = ["bot"] * 5 + ["Bot", "ada", "lin", "", None]
    edits = [
        (
            *metadata,
            choice(editors),
            choice(["update", "update", "insert", "delete", "DELETE"]),
            choice(edited_ids),
            *choice(ways[: size // 3])[1:],
        )
        for metadata in grid.stamps(size)
    ]
    return {
        "input_ways": ways,
        "input_points": [
            (grid.point_geom(grid.spot()), grid.tags(road=False)) for _ in range(size)
        ],
        "binary_ways": [
            (choice(ids), grid.uuid(), grid.binary_geom(street), grid.tags())
            for street in jittered + streets[: size // 4]
        ],
        "arc_vertices": [
            (
                grid.uuid(),
                choice(paths),
                *(grid.spot() if grid.chance(0.9) else (None, 1.0)),
            )
            for _ in range(2 * size)
        ],
        "way_edits": edits,
    }


def _generate_stored_tables(grid, size):
    choice, streets = grid.random.choice, [grid.street() for _ in range(size)]
    streets += [street[::step] for step in (1, -1) for street in streets[: size // 15]]
    lon, lat = grid.corners[0, 0]
    ring = [grid.near((lon, lat - 0.002), 4e-4) for _ in range(5)]
    streets += [
        ring + ring[:1],
        [grid.near((lon, lat - 1e-4 * step), 3e-5 * bool(step)) for step in range(40)],
    ]
    streets += [[choice(street)] for street in streets[-size // 10 :]]
    nodes = {2**63 - 1: (-1e-12, 0.00048828125), -(2**63): (180.0, -90.0)}
    ways = []
    links = set()
    for way_id, street in zip(
        grid.random.sample([*range(-10, 3 * size), 2**40], len(streets)), streets
    ):
        layer = choice([1] * 16 + [0, 0, 2, -1]) if len(street) < 40 else 1
        is_area = grid.chance(0.05)
        for position, point in enumerate(street, 1):
            node_id = terms.node_id(
                terms.Vertex((), *point), choice([1, layer]) if position == 1 else layer
            )
            nodes.setdefault(node_id, point)
            if grid.chance(0.98):
                links.add((way_id, node_id, 1 if is_area else position))
        if grid.chance(0.96):
            ways.append((way_id, grid.uuid(), grid.text_geom(street), grid.tags()))
    invalid_coordinates = [(None, 1.0), (1.0, None), (math.nan, 1.0), (181.0, 0.0)]
    stored_nodes = [
        (
            id_,
            *(choice(invalid_coordinates) if id_ and grid.chance(0.03) else point),
            grid.tags(road=False) if grid.chance(0.25) else None,
        )
        for id_, point in nodes.items()
        if not id_ or grid.chance(0.98)
    ]

    def format_ring(*corners):
        return f"({format_coordinates(grid.corners[corner] for corner in corners)})"

    last = grid.side - 1
    shell = format_ring((0, 0), (last, 0), (last, last), (0, last), (0, 0))
    hole = format_ring((2, 2), (5, 2), (4, 5), (2, 2))
    zones = [
        f"POLYGON({shell},{hole})",
        f"MULTIPOLYGON(({hole}),({format_ring((1, 1), (6, 3), (3, 3), (1, 6))}))",
        f"POLYGON(({format_coordinates([(lon - 3, lat), (lon, lat), (lon, lat + 2), (lon - 3, lat + 2)])}))",
        "POLYGON((50 50,51 50,51 51,50 50))",
        f"LINESTRING{shell}",
        "POLYGON EMPTY",
        None,
    ]
    edit_points = list(nodes.values())[: size // 2]
    return {
        "stored_nodes": stored_nodes,
        "stored_ways": ways + [(2**42, None, None, None)],
        "stored_links": [(*link, None, *nodes[link[1]]) for link in sorted(links)],
        "point_edits": grid.with_copies(
            [
                (*metadata, grid.point_geom(choice(edit_points)), grid.tags(road=False))
                for metadata in grid.stamps(size)
            ]
        ),
        "extract_zones": [(i - 1, None, geom) for i, geom in enumerate(zones)],
    }


def write_edge_case_tables(folder, seed=1, size=120, lon=0.0, lat=47.6):
    """Write all tables from two random street grids: raw tables near (lon, lat), stored tables near (lon, -lat)."""
    side = max(7, math.isqrt(size))
    raw_grid = RandomStreetGrid(seed, lon, lat, side)
    stored_grid = RandomStreetGrid(seed + 1, lon, -lat, side)
    raw_tables = {
        name: raw_grid.with_copies(rows)
        for name, rows in _generate_raw_tables(raw_grid, size).items()
    }
    return write_tables(
        folder, **raw_tables, **_generate_stored_tables(stored_grid, size)
    )
