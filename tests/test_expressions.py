"""Tests for geometry, tag, ID and numeric expressions. All corrupted text and binary inputs are synthetic."""

import json
import math
import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.brute_force import terms
from tests.odd_tables import NON_OBJECT_TAGS, EDGE_CASE_TAGS, RandomStreetGrid, wkb
from waymesh.functions import tags, xml
from waymesh.functions.geometry import with_parsed_geometry
from waymesh.functions.grid import Grid
from waymesh.functions.sql import quoted
from waymesh.functions.wkb import point_ewkb


def evaluate(spark, expression, **columns):
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def decoded(spark, geoms):
    rows = (
        with_parsed_geometry(spark.createDataFrame(pa.table({"geom": geoms})))
        .toArrow()
        .to_pylist()
    )
    return [
        terms.Shape(
            row["status"],
            row["kind"],
            row["srid"],
            [
                (
                    (*row["paths"][vertex["part"] - 1], vertex["step"]),
                    vertex["lon"],
                    vertex["lat"],
                )
                for vertex in row["vertices"]
            ],
        )
        for row in rows
    ]


def corrupt_texts(texts, insert_chars, copies):
    """Yield copies of each text, randomly corrupted by inserting a character, deleting a character or truncating."""
    rng = random.Random(7)
    for text in texts * copies:
        pos = rng.randrange(len(text))
        yield rng.choice(
            [
                text[:pos] + rng.choice(insert_chars) + text[pos:],
                text[:pos] + text[pos + 1 :],
                text[:pos],
            ]
        )


def test_vertex_paths_count_empty_members_and_all_nesting_levels(spark):
    (shape,) = decoded(
        spark,
        [
            "geometrycollection m(POINT EMPTY, MULTIPOLYGON(EMPTY,((1 2 0),(3 4 0,5 6 0))), MULTIPOINT(7 8 0))"
        ],
    )
    assert shape.kind == "GEOMETRYCOLLECTION"
    assert shape.vertices == [
        ((2, 2, 1, 1), 1, 2),
        ((2, 2, 2, 1), 3, 4),
        ((2, 2, 2, 2), 5, 6),
        ((3, 1, 1), 7, 8),
    ]


def test_wkt_decoding_matches_reference_parser(spark):
    street_grid = RandomStreetGrid(3, 0.0, 47.6, 7)
    base_geoms = [
        geom
        for _ in range(300)
        if (geom := street_grid.text_geom(street_grid.street()))
    ]
    base_geoms += [
        "POINT(+.5 -1.e1)",
        "POINTM(1 2 NaN)",
        "MULTIPOINT((1 2),EMPTY,3 4,5 6)",
        "POINT Z EMPTY",
    ] * 20
    edge_cases = [
        None,
        "POINT(1 2,3 4)",
        "POINT(1e999 0)",
        "POINT(1 2),POINT(3 4)",
        "LINESTRING((1 2,3 4))",
        "GEOMETRYCOLLECTION(POINT(1 2)),GEOMETRYCOLLECTION(POINT(1 2))",
        "GEOMETRYCOLLECTION(POINT(1 2))),GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(POINT(1 2))",
    ]
    geoms = [*base_geoms, *edge_cases, *corrupt_texts(base_geoms, "(), -E", 8)]
    assert [
        geom
        for geom, shape in zip(geoms, decoded(spark, geoms))
        if shape != terms.shape(geom)
    ] == []


@pytest.mark.parametrize("form", ["LINESTRING({})", "polygon z (({}))"])
def test_large_wkt_is_fully_decoded(spark, form):
    (shape,) = decoded(
        spark, [form.format(",".join(f"{i / 1000} 47" for i in range(100_000)))]
    )
    assert len(shape.vertices) == 100_000


def test_wkb_decoding_matches_reference_parser(spark):
    street_grid = RandomStreetGrid(4, 0.0, 47.6, 7)
    nested = wkb(
        7,
        [
            wkb(1, (1, 2), ">", iso=2),
            wkb(6, [wkb(3, [[(3, 4), (5, 6)], [], [(7, 8)]])]),
        ],
        flags=0x20000000,
    )
    oversized_count_wkb = b"\x01\x02\0\0\0\xff\xff\xff\xff"
    geoms = (
        [street_grid.binary_geom(street_grid.street()) for _ in range(400)]
        + [nested[:size] for size in range(len(nested) + 1)]
        + [oversized_count_wkb]
    )
    assert decoded(spark, geoms) == [terms.shape(geom) for geom in geoms]


def test_hex_wkb_decodes_like_binary_in_column_mixed_with_wkt(spark):
    street_grid = RandomStreetGrid(5, 0.0, 47.6, 7)
    binary_geoms = [
        geom
        for _ in range(300)
        if (geom := street_grid.binary_geom(street_grid.street()))
    ]
    hex_geoms = [
        text
        for geom in binary_geoms
        for text in (geom.hex(), geom.hex().upper(), f"\\x{geom.hex()}")
    ]
    point = wkb(1, (1, 2)).hex()
    edge_cases = [
        None,
        "",
        "POINT(1 2)",
        "01",
        "0",
        point[:-1],
        f"{point}0",
        f"{point} ",
        point.replace("f", "g"),
    ]
    expected = [
        *(terms.shape(geom) for geom in binary_geoms for _ in range(3)),
        *map(terms.shape, edge_cases),
    ]
    assert decoded(spark, hex_geoms + edge_cases) == expected


def test_doubles_round_trip_through_wkb_bit_for_bit(spark):
    rng = random.Random(2)
    values = [0.0, -0.0, 5e-324, -2.2250738585072014e-308, 90.0]
    values += [
        rng.uniform(-90, 90) * 10.0 ** -rng.choice([0, 0, 5, 300, 315])
        for _ in range(3000)
    ]
    points = evaluate(
        spark, point_ewkb("lon", "lat"), lon=[*values, None], lat=[*values[::-1], 1.0]
    )
    assert points == [
        *(
            struct.pack("<BIIdd", 1, 0x20000001, 4326, *pair)
            for pair in zip(values, values[::-1])
        ),
        None,
    ]
    for geoms in (points, [wkb(2, list(zip(values, values)), ">")]):
        decoded_lons = [
            lon for shape in decoded(spark, geoms) for _, lon, _ in shape.vertices
        ]
        assert list(map(float.hex, decoded_lons)) == list(map(float.hex, values))


def test_large_wkb_is_fully_decoded_and_corrupted_wkb_does_not_raise(spark):
    rng = random.Random(3)
    line = [(i / 1000, 47) for i in range(100_000)]
    multipoint = wkb(4, [wkb(1, pair) for pair in line[:5000]])
    assert [
        len(shape.vertices) for shape in decoded(spark, [wkb(2, line), multipoint])
    ] == [100_000, 5000]
    nested = wkb(7, [wkb(5, [wkb(2, line[:2])]), wkb(3, [line[:3]], ">"), wkb(7, [])])
    corrupted = [
        nested[:pos] + rng.randbytes(1) + nested[pos + 1 :]
        for pos in range(len(nested))
        for _ in range(9)
    ]
    malformed = [
        wkb(4, [wkb(2, line[:2])]),
        wkb(6, [wkb(1, (1, 2))]),
        nested + nested,
        wkb(1, (1, 2)) + b"\0",
    ]
    statuses = [shape.status for shape in decoded(spark, malformed + corrupted)]
    assert statuses[:4] == ["bad"] * 4 and statuses[4:] == [
        terms.shape(geom).status for geom in corrupted
    ]


def test_tags_are_parsed_as_strict_json(spark):
    street_grid = RandomStreetGrid(5, 0.0, 47.6, 7)
    base_texts = [
        text
        for _ in range(300)
        if (text := street_grid.tags()) and "0.0001" not in text
    ]
    edge_cases = [
        *NON_OBJECT_TAGS,
        "{" + ", ".join(EDGE_CASE_TAGS) + "}",
        r'{"~": "~", "a": 1, "a": null, "n": [":null", {"k\":null,": null, "s": ",\"x\":null"}]}',
        '{"a": 12345678.5, "b": -2.0, "c": 1e2, "d": 123456789012345678901234567890, "e": -0.00025}',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]}',
        '{"a": NaN}',
    ]
    texts = [*base_texts, *edge_cases, *corrupt_texts(base_texts, '{}[]",:\\', 8)]
    for text, entries in zip(texts, evaluate(spark, tags.tag_entries(), tags=texts)):
        parsed = terms.tag_object(text)
        expected = (
            parsed
            if parsed is None
            else sorted((key, terms.text(value)) for key, value in parsed.items())
        )
        assert (
            entries and sorted(tuple(entry.values()) for entry in entries)
        ) == expected, text
    assert evaluate(spark, tags.tag_text("highway"), tags=texts) == [
        terms.get_non_null_tags(text).get("highway") for text in texts
    ]


def test_tag_lookup_handles_escaped_and_duplicate_keys(spark):
    texts = [
        r'{"key": true}',
        '{"key": 1, "key": 2}',
        '{"key": 1, "key": null}',
        '{"Key": 1}',
        '{"a": {"key": 1}}',
    ]
    assert evaluate(spark, tags.tag_text("key"), tags=texts) == [
        "True",
        "2",
        None,
        None,
        None,
    ]


def test_merge_tags_is_shallow_type_preserving_and_idempotent(spark):
    base = r'{"a": true, "b": {"x": 1, "y": 2}, "c": "\"\n", "d": 1}'
    update = '{"b": {"x": null}, "d": null, "e": "1"}'
    (merged,) = evaluate(
        spark, tags.merge_tags("base", "update"), base=[base], update=[update]
    )
    assert json.loads(merged) == {"a": True, "b": {"x": None}, "c": '"\n', "e": "1"}
    assert evaluate(
        spark, tags.merge_tags("base", "update"), base=[merged], update=[update]
    ) == [merged]


@pytest.mark.parametrize(
    "lon, lat, layer, resolution, node_id",
    [
        (0.0, 0.0, 1, 6, 64081962224641),
        (-74.0, 40.7, 1, 6, -528296951075359),
        (180.0, 90.0, 1, 6, 1505003832224641),
        (180.0, 90.0, 6129, 6, None),
        (2.0000005, 48.0, 1, 6, 80092260229762),
        (-2.0000005, 48.0, 1, 6, 48071760219520),
        (2.0000004999999996, 48.0, 1, 6, 80092260229762),
        (2.0, 51.0, 1, 6, 80092255224641),
        (2.000001, 42.994879, 1, 6, 80092255224641),
        (-2.0, 48.0, 2, 6, 96143536449282),
        (2.0, 48.0, 0, 6, 0),
        (2.0, 48.0, -1, 6, -80092252224641),
        (2.0004, 48.0004, 1, 3, 80092252224641),
        (2.0, 48.0000001, 1, 7, 80092252224641),
    ],
)
def test_known_node_ids(spark, lon, lat, layer, resolution, node_id):
    assert evaluate(
        spark, Grid(resolution).node_id(layer=str(layer)), lon=[lon], lat=[lat]
    ) == [node_id]


@pytest.mark.parametrize(
    "resolution, prime",
    [(1, 11), (5, 180000017), (6, 8005121), (7, 8005121), (9, 1000000007)],
)
def test_ids_are_exact_on_and_around_rounding_ties(spark, resolution, prime):
    rng = random.Random(resolution)
    ties = [
        (int(rng.uniform(-89, 89) * scale * 10**resolution) + 0.5) / 10**resolution
        for scale in (1, 0.01, 1e-5) * 60
    ]
    values = [
        tie + ulps * math.ulp(tie)
        for tie in ties
        for ulps in (-40, -20, -9, -4, -2, -1, 0, 1, 2, 4, 9, 20, 40)
    ]
    expected = [
        terms.node_id(terms.Vertex((), *pair), -3, resolution, prime)
        for pair in zip(values, values[::-1])
    ]
    assert (
        evaluate(
            spark,
            Grid(resolution, prime).node_id(layer="-3"),
            lon=values,
            lat=values[::-1],
        )
        == expected
    )


def test_coordinates_are_rounded_from_their_exact_value(spark):
    rng = random.Random(1)
    values = [100.0, 0.0, 1e-7, -1e-12, 5e-11, -5e-11, 0.00048828125, 0.00146484375]
    values += [
        round(rng.uniform(-180, 180) * scale, 10) + 5e-11
        for scale in (1, 1e-3, 1e-9) * 1000
    ]
    assert evaluate(spark, expr(xml.coordinate_sql("value")), value=values) == [
        terms.ten_decimals(value) for value in values
    ]


def test_quoted_sql_literal_preserves_special_characters(spark):
    text = "it's \\ \" ${spark.app.name} \n %_"
    assert spark.sql(f"SELECT {quoted(text)}").first()[0] == text
