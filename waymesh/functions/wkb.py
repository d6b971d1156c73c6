"""Decode well-known binary (WKB) with built-in Spark expressions, and encode points as EWKB.

An `aggregate` expression scans a geometry's headers, keeping a stack of open collections and polygons and recording
the offset of each part's coordinates. Numbers are decoded via hexadecimal, using a reversed copy of the bytes for
little-endian values. Doubles are reconstructed exactly from their sign, exponent and mantissa.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, expr, when

from waymesh.functions.sql import let, quoted

# Geometry types ordered by type code, starting at 1, and the EWKB SRID flag bit. The next two higher bits flag
# Z and M; ISO codes add 1000 for Z and 2000 for M instead.
_GEOMETRY_TYPES = (
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
    "GEOMETRYCOLLECTION",
)
_POINT, _LINE, _POLYGON, _COLLECTION = 1, 2, 3, 7
_SRID_BIT = 29
_WGS84 = 4326
_LITTLE_ENDIAN_POINT = np.dtype(
    [("order", "u1"), ("type", "<u4"), ("srid", "<i4"), ("lon", "<f8"), ("lat", "<f8")]
)

_LEVEL_DDL = (
    "STRUCT<code: BIGINT, type: BIGINT, byte_order: BINARY, size: BIGINT, number: INT>"
)
_PART_DDL = "STRUCT<path: ARRAY<INT>, code: BIGINT, byte_order: BINARY, start: BIGINT, size: BIGINT, stride: BIGINT>"


def is_hex_wkb_sql(text: str) -> str:
    r"""Return SQL that checks for hex-encoded WKB, either unprefixed as PostGIS writes it or with a `\x` prefix."""
    return f"substr({text}, 1, 1) IN ('0', '\\\\') AND {text} RLIKE {quoted(r'^(?:\\x)?0[01](?:\p{XDigit}{2})++\z')}"


def hex_bytes_sql(text: str) -> str:
    return f"unhex(substring_index({text}, 'x', -1))"


def normalize_hex_wkb(geom: str) -> Column:
    """Normalize hex WKB to unprefixed uppercase so that equal bytes compare equal as text. Other text is unchanged."""
    return expr(f"if({is_hex_wkb_sql(geom)}, hex({hex_bytes_sql(geom)}), {geom})")


def _read_integer_sql(offset: str, size: int, byte_order: str) -> str:
    """Return SQL that reads a `size`-byte integer at `offset`, or yields null if the byte order is invalid."""
    raw_bytes = f"""CASE {byte_order} WHEN X'01' THEN substring(wkb.mirrored, int(-{size} - ({offset})), {size})
                                   WHEN X'00' THEN substring(wkb.bytes, int({offset} + 1), {size}) END"""
    return f"bigint(conv(hex({raw_bytes}), 16, -10))"


def _bits_to_double_sql(bits: str) -> str:
    exponent = f"(shiftright({bits}, 52) & 2047)"
    magnitude = f"(({bits} & {2**52 - 1}) + least({exponent}, 1) * {2**52}) * pow(2, greatest({exponent}, 1) - 1075)"
    return f"if(({bits} & {2**63 - 1}) > {2047 << 52}, double('NaN'), if({bits} < 0, -1, 1) * ({magnitude}))"


def _type_code_sql(type_word: str) -> str:
    return f"({type_word} & {2**_SRID_BIT - 1})"


def _parse_step_sql() -> str:
    """Return SQL that advances the parser state `walk` by one member or ring. Invalid input sets its offset to null."""
    parent = "try_element_at(open, -1)"
    iso_code = _type_code_sql("type")
    is_ring = f"{parent}.code = {_POLYGON}"
    code = f"{iso_code} % 1000"
    byte_order = (
        f"if({is_ring}, {parent}.byte_order, substring(wkb.bytes, int(walk.at) + 1, 1))"
    )
    # A ring has no header, so parse it as a linestring with its polygon's dimensions.
    type_word = f"if({is_ring}, {parent}.type - 1, {_read_integer_sql('walk.at + 1', 4, byte_order)})"
    header = f"""named_struct('code', {code}, 'type', type, 'byte_order', {byte_order},
        'start', walk.at + if({is_ring}, 0, 5 + 4 * getbit(type, {_SRID_BIT})) + if({code} = {_POINT}, 0, 4),
        'stride', 16 + 8 * greatest(({iso_code} div 1000 + 1) div 2, bit_count(shiftright(type, {_SRID_BIT + 1}))),
        'fits', {iso_code} < 4000 AND {code} BETWEEN {_POINT} AND {_COLLECTION}
            AND {parent}.code IN ({_POLYGON}, {_COLLECTION}, {code} + 3),
        'open', transform(open, (level, depth) -> struct(level.code, level.type, level.byte_order, level.size,
            level.number + int(depth = size(open) - 1) AS number)))"""
    next_state = f"""named_struct(
        'at', CASE WHEN item.fits THEN item.start + if(item.code > {_LINE}, 0, size * item.stride) END,
        'open', if(item.code <= {_LINE}, item.open,
            array_append(item.open, struct(item.code, item.type, item.byte_order, size, 0 AS number))),
        'parts', if(item.code > {_LINE} OR size = 0, walk.parts, array_append(walk.parts, struct(
            slice(item.open.number, 2, size(item.open)) AS path,
            item.code, item.byte_order, item.start, size, item.stride))))"""
    depth = "array_max(transform(walk.open, (level, depth) -> if(level.number < level.size, depth + 1, 0)))"
    item = let("open", f"slice(walk.open, 1, {depth})", let("type", type_word, header))
    size = f"if(item.code = {_POINT}, 1, {_read_integer_sql('item.start - 4', 4, 'item.byte_order')})"
    return f"if(walk.at < length(wkb.bytes), {let('item', item, let('size', size, next_state))}, walk)"


def parse_wkb_sql(geom: str) -> str:
    """Return SQL that parses WKB or EWKB into `kind`, `srid`, `paths` and `vertices`.

    `paths` is null unless the input is exactly one well-formed geometry.
    """
    byte_order = "substring(wkb.bytes, 1, 1)"
    code = f"int({_type_code_sql('outer_type')} % 1000)"
    initial_state = f"""named_struct('at', 0L, 'open', array(CAST(struct({_COLLECTION}, 0, X'', 1, 0) AS {_LEVEL_DDL})),
        'parts', CAST(array() AS ARRAY<{_PART_DDL}>))"""
    # Every member or ring takes at least four bytes, and a standalone point or linestring needs only one step.
    steps = f"sequence(0, if({code} > {_LINE}, length(wkb.bytes) div 4, 0))"
    parts = f"""aggregate({steps}, {initial_state}, (walk, _) -> {_parse_step_sql()},
        walk -> if(walk.at = length(wkb.bytes) AND walk.open.number = walk.open.size, walk.parts, NULL))"""
    bits = _read_integer_sql(
        "part.start + part.stride * (at div 2) + 8 * (at % 2)", 8, "part.byte_order"
    )
    coords = f"transform(transform(sequence(0, 2 * part.size - 1), at -> {bits}), bits -> {_bits_to_double_sql('bits')})"
    # An empty point is encoded as NaN NaN.
    non_empty_parts = f"""filter(transform({parts}, part -> struct(part.path, part.code, {coords} AS values)),
        part -> NOT (part.code = {_POINT} AND isnan(part.values[0]) AND isnan(part.values[1])))"""
    vertex = """named_struct('lon', part.values[2 * step - 2], 'lat', part.values[2 * step - 1],
        'part', index + 1, 'step', step)"""
    srid = (
        f"int(shiftright(shiftleft({_read_integer_sql('5', 4, byte_order)}, 32), 32))"
    )
    decoded = f"""named_struct(
        'kind', get(array{_GEOMETRY_TYPES}, {code} - 1),
        'srid', if(getbit(outer_type, {_SRID_BIT}) = 1, {srid}, NULL),
        'paths', parts.path,
        'vertices', flatten(transform(parts, (part, index) ->
            transform(sequence(1, int(size(part.values) / 2)), step -> {vertex}))))"""
    reversed_bytes = "encode(reverse(decode(bytes, 'ISO-8859-1')), 'ISO-8859-1')"
    buffers = let(
        "bytes", geom, f"named_struct('bytes', bytes, 'mirrored', {reversed_bytes})"
    )
    return let(
        "wkb",
        buffers,
        let(
            "outer_type",
            _read_integer_sql("1", 4, byte_order),
            let("parts", non_empty_parts, decoded),
        ),
    )


def point_ewkb(lon: str, lat: str) -> Column:
    """Encode coordinates as a little-endian 2D EWKB point in WGS84, or return null if either coordinate is null.

    Spark has no expression for the raw bits of a double, so an Arrow UDF packs each batch with NumPy.
    """

    def encode(lons: pa.Array, lats: pa.Array) -> pa.Array:
        points = np.full(
            len(lons),
            np.array((1, _POINT | 1 << _SRID_BIT, _WGS84, 0, 0), _LITTLE_ENDIAN_POINT),
        )
        points["lon"], points["lat"] = (
            values.to_numpy(zero_copy_only=False) for values in (lons, lats)
        )
        packed = pa.Array.from_buffers(
            pa.binary(points.itemsize),
            len(points),
            [None, pa.py_buffer(points.tobytes())],
        )
        return packed.cast(pa.binary())

    return when(
        col(lon).isNotNull() & col(lat).isNotNull(),
        arrow_udf(encode, "BINARY")(lon, lat),
    )
