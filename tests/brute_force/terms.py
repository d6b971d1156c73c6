"""Scalar reference helpers for geometries, tags, node ids and distances."""

import json
import math
import re
import struct
from collections import defaultdict, namedtuple
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext
from functools import cache

Vertex = namedtuple("Vertex", "path lon lat")
Shape = namedtuple("Shape", "status kind srid vertices")
GEOMETRY_TYPES = [
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
    "GEOMETRYCOLLECTION",
]
PRIME = 8005121


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def is_valid_coordinate(lon, lat):
    return lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90


def _read_wkt(wkt, on_polygon=lambda path: None):
    tokens = re.findall(r"[(),;=]|[^\s(),;=]+", wkt.upper(), re.ASCII)[::-1]
    vertices, srid = [], None

    def expect(token):
        if tokens.pop() != token:
            raise ValueError(token)

    def parse_vertex(path):
        ordinates = []
        while tokens[-1] not in ",)":
            ordinates.append(float(tokens.pop()))
        if not 2 <= len(ordinates) <= 4:
            raise ValueError(ordinates)
        vertices.append(Vertex(path, *ordinates[:2]))

    def parse_body(kind, path):
        if tokens[-1] == "EMPTY":
            return tokens.pop()
        expect("(")
        if kind == "POLYGON":
            on_polygon(path)
        for index in range(1, len(tokens) + 1):
            child_path = (*path, index)
            if kind in ("POINT", "LINESTRING"):
                parse_vertex(child_path)
            elif kind == "MULTIPOINT" and tokens[-1] not in ("(", "EMPTY"):
                parse_vertex((*child_path, 1))
            elif kind == "GEOMETRYCOLLECTION":
                parse_geometry(child_path)
            else:
                parse_body(
                    "LINESTRING" if kind == "POLYGON" else kind.removeprefix("MULTI"),
                    child_path,
                )
            if kind == "POINT" or tokens[-1] != ",":
                return expect(")")
            tokens.pop()
        raise ValueError("cut short")

    def parse_geometry(path):
        kind, dimension_suffix = re.fullmatch("(.*?)(ZM|Z|M|)", tokens.pop()).groups()
        if kind not in GEOMETRY_TYPES:
            raise ValueError(kind)
        if not dimension_suffix and tokens[-1] in ("Z", "M", "ZM"):
            tokens.pop()
        parse_body(kind, path)
        return kind

    if tokens[-1] == "SRID":
        tokens.pop()
        expect("=")
        srid = int(tokens.pop())
        expect(";")
    kind = parse_geometry(())
    return kind, srid, vertices, bool(tokens)


def _read_wkb(wkb):
    vertices, offset = [], 0

    def unpack(fmt):
        nonlocal offset
        values = struct.unpack_from(fmt, wkb, offset)
        offset += struct.calcsize(fmt)
        return values

    def parse_geometry(path):
        byte_order = "><"[unpack("B")[0]]
        (type_code,) = unpack(byte_order + "I")
        iso_dimension, base_type = divmod(type_code & 0x1FFFFFFF, 1000)
        kind = dict(enumerate(GEOMETRY_TYPES, 1))[base_type]
        vertex_fmt = byte_order + "d" * (
            2 + [0, 1, 1, 2][iso_dimension] + (type_code >> 31) + (type_code >> 30 & 1)
        )
        srid = unpack(byte_order + "i")[0] if type_code >> 29 & 1 else None
        if kind == "POINT":
            lon, lat = unpack(vertex_fmt)[:2]
            if not (math.isnan(lon) and math.isnan(lat)):
                vertices.append(Vertex((*path, 1), lon, lat))
            return kind, srid
        for index in range(1, unpack(byte_order + "I")[0] + 1):
            if kind == "LINESTRING":
                vertices.append(Vertex((*path, index), *unpack(vertex_fmt)[:2]))
            elif kind == "POLYGON":
                for vertex_index in range(1, unpack(byte_order + "I")[0] + 1):
                    vertices.append(
                        Vertex((*path, index, vertex_index), *unpack(vertex_fmt)[:2])
                    )
            else:
                parse_geometry((*path, index))
        return kind, srid

    return *parse_geometry(()), vertices, offset != len(wkb)


@cache
def shape(geom):
    if geom is None:
        return Shape("null", None, None, [])
    try:
        kind, srid, vertices, has_trailing_data = (
            _read_wkb(geom) if isinstance(geom, bytes) else _read_wkt(geom)
        )
    except (ValueError, LookupError, struct.error):
        return Shape("bad", None, None, [])
    if has_trailing_data or not all(
        is_valid_coordinate(vertex.lon, vertex.lat) for vertex in vertices
    ):
        return Shape("bad", None, None, [])
    return Shape("ok" if vertices else "empty", kind, srid, vertices)


def polygon_paths(wkt):
    _read_wkt(wkt, (paths := []).append)
    return paths


def get_line_segments(geom):
    """Return (position, start vertex, end vertex) for each line segment."""
    vertices = shape(geom).vertices
    return [
        (pos, a, b)
        for pos, (a, b) in enumerate(zip(vertices, vertices[1:]), 1)
        if a.path[:-1] == b.path[:-1]
    ]


def _reject_json_constant(constant):
    raise ValueError(constant)


@cache
def tag_object(tags):
    """Parse tags into a dict, or return None if they are not a valid JSON object."""
    try:
        parsed = json.loads(tags, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _drop_null_fields(value):
    if isinstance(value, dict):
        return {
            key: _drop_null_fields(child)
            for key, child in value.items()
            if child is not None
        }
    return (
        [_drop_null_fields(child) for child in value]
        if isinstance(value, list)
        else value
    )


def text(value):
    if isinstance(value, dict | list):
        return json.dumps(
            _drop_null_fields(value), separators=(",", ":"), ensure_ascii=False
        )
    return None if value is None else str(value)


def get_non_null_tags(tags):
    return {
        key: text(value)
        for key, value in (tag_object(tags) or {}).items()
        if value is not None
    }


def exported(tags):
    non_empty_tags = [
        (key, value) for key, value in get_non_null_tags(tags).items() if value
    ]
    return sorted(non_empty_tags, key=lambda tag: (len(tag[0].encode()), tag[0]))


def strip_invalid_xml_chars(value):
    return re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]", "", value)


def escape(value):
    replacements = {
        "&": "&amp;",
        "<": "&lt;",
        '"': "&quot;",
        "\t": "&#9;",
        "\n": "&#10;",
        "\r": "&#13;",
    }
    return "".join(
        replacements.get(character, character)
        for character in strip_invalid_xml_chars(value)
    )


def get_round_trip_tags(tags):
    return [
        (strip_invalid_xml_chars(key), strip_invalid_xml_chars(value.replace('"', "")))
        for key, value in exported(tags)
    ]


def joined(pairs):
    return "|".join(f"{key}={value}" for key, value in pairs)


def commas(numbers):
    return ",".join(map(str, numbers))


def ten_decimals(degrees):
    return f"{degrees:.10f}".rstrip("0").removesuffix(".")


@cache
def cell(degrees, resolution=6):
    return (
        Decimal(f"{degrees:.14e}").quantize(Decimal(10) ** -resolution, ROUND_HALF_UP)
        * 1000000
    )


def tile(place):
    return math.floor(cell(place.lon) / 50000), math.floor(cell(place.lat) / 50000)


def node_id(place, layer=1, resolution=6, prime=PRIME):
    with localcontext(Context(prec=60)):
        unrounded_id = (
            cell(place.lat, resolution) + prime * (cell(place.lon, resolution) + prime)
        ) * layer
        return int(unrounded_id.to_integral_value(ROUND_HALF_UP))


def point_key(geom, **grid):
    geometry = shape(geom)
    return (
        node_id(geometry.vertices[0], **grid)
        if geometry.kind == "POINT" and geometry.vertices
        else None
    )


def layers(tags, key="topo:layer"):
    """Return (start layer, way layer), or None if either tag is not a 32-bit integer."""
    way_layer = get_non_null_tags(tags).get(key, "1")
    raw_layers = get_non_null_tags(tags).get(f"{key}:start", way_layer), way_layer
    if all(
        re.fullmatch(" *[-+]?[0-9]+ *", layer) and -(2**31) <= int(layer) < 2**31
        for layer in raw_layers
    ):
        return int(raw_layers[0]), int(raw_layers[1])
    return None


def metres(a, b):
    lat_a = math.radians(a.lat)
    lat_b = math.radians(b.lat)
    sin_half_dlat = math.sin(math.radians(b.lat - a.lat) / 2)
    sin_half_dlon = math.sin(math.radians(b.lon - a.lon) / 2)
    return (
        2
        * 6371008.8
        * math.asin(
            min(
                1,
                math.sqrt(
                    sin_half_dlat**2
                    + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
                ),
            )
        )
    )


def length(geom):
    return sum(metres(a, b) for _, a, b in get_line_segments(geom))


def select_nearest(candidates, tolerance=1e-6):
    """Return the nearest (distance, ...) tuple, breaking ties within `tolerance` by the smallest remaining fields."""
    min_distance = min(candidate[0] for candidate in candidates)
    return min(
        (
            candidate
            for candidate in candidates
            if candidate[0] <= min_distance + tolerance
        ),
        key=lambda x: x[1:],
    )
