"""End-to-end conversion tests covering the output file, tables, configuration and recovery."""

import json
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.brute_force import raw
from tests.brute_force.tables import ReferenceTables
from tests.comparing import assert_same_rows, parse_osm_file, collect_rows
from tests.odd_tables import write_tables
from waymesh.__main__ import build_parser, run
from waymesh.functions.grid import Grid
from waymesh.functions.xml import XmlStyle
from waymesh.operators.connectivity import find_connected_components
from waymesh.operators.network import Network
from waymesh.operators.topology import connect
from waymesh.operators.validation import (
    topology_key_violations,
    rejected_ways,
    require_unique_keys,
)
from waymesh.operators.ways import validate_ways
from waymesh.plans import building, input_quality
from waymesh.sources import schemas
from waymesh.sources.stores import FolderStore
from waymesh.sources.topology_tables import DEFAULT_NAMES, read_topology

STYLE = XmlStyle(
    user="test", generator="test", timestamp=datetime(2024, 1, 1, tzinfo=UTC)
)
META = 'user="test" uid="1" visible="true" version="1" changeset="1" timestamp="2024-01-01T00:00:00Z"'

WAYS = [
    (
        1,
        "U1",
        "LINESTRING(2 48, 2.001 48, 2.002 48)",
        r'{"highway":"primary","name":"A & \"B\" <C>"}',
    ),
    (2, "u2", "LINESTRING(2.001 48.001, 2.0010004 48, 2.001 47.999)", None),
    (3, "u3", "LINESTRING(2 47.999, 2.001 48, 2.002 48.001)", '{"topo:layer":2}'),
    (
        4,
        "u4",
        "LINESTRING(2.002 48, 2.003 48)",
        '{"topo:layer":"2","topo:layer:start":"1"}',
    ),
    (5, None, "LINESTRING(2 48, 2.001 48)", "{}"),
    (6, "u6", None, "{}"),
    (
        7,
        "u7",
        "LINESTRING(2 48, 2.001 48.001, 2.001 47.999, 2 48)",
        '{"lanes":0,"area":true,"ref":null,"note":""}',
    ),
    (8, "u8", "LINESTRING(2 48, 3 48)", '{"topo:layer":"bridge"}'),
]
POINTS = [
    ("POINT(2.001 48)", '{"name":"X & Y"}'),
    ("POINT(2 48)", None),
    ("POINT(2.002 48)", '{"ref":"b"}'),
    ("POINT(2.002 48)", '{"ref":"a"}'),
    ("POINT(2.003 48)", '{"ref":"c"}'),
    ("POINT(5 45)", '{"ref":"d"}'),
    ("LINESTRING(2 48, 3 48)", None),
]
A = 80092252224641
B = 80100257345641
C = 80108262466641
D = 80100257346641
E = 80100257344641
F = 160184504447282
G = 160200514691282
H = 160216524935282
RAMP = 160232535175282


def element(name, attributes, refs=(), tags=None):
    children = [f'<nd ref="{ref}"/>' for ref in refs] + [
        f'<tag k="{key}" v="{value}"/>' for key, value in (tags or {}).items()
    ]
    if tags is None:
        return f"\t<{name} {attributes} {META}/>\n"
    return (
        f"\t<{name} {attributes} {META}>\n"
        + "".join(f"\t\t{child}\n" for child in children)
        + f"\t</{name}>\n"
    )


EXPECTED_FILE = "".join(
    [
        '<?xml version="1.0" encoding="UTF-8"?>\n<osm version="0.6" generator="test">\n',
        '\t<bounds minlat="47.999000" minlon="2.000000" maxlat="48.001000" maxlon="2.003000"/>\n',
        element("node", f'id="{A}" lat="48" lon="2"', tags={}),
        element("node", f'id="{E}" lat="47.999" lon="2.001"'),
        element("node", f'id="{B}" lat="48" lon="2.001"', tags={"name": "X &amp; Y"}),
        element("node", f'id="{D}" lat="48.001" lon="2.001"'),
        element("node", f'id="{C}" lat="48" lon="2.002"', tags={"ref": "a"}),
        element("node", f'id="{F}" lat="47.999" lon="2"'),
        element("node", f'id="{G}" lat="48" lon="2.001"'),
        element("node", f'id="{H}" lat="48.001" lon="2.002"'),
        element("node", f'id="{RAMP}" lat="48" lon="2.003"'),
        element(
            "way",
            'id="1"',
            [A, B, C],
            {"name": "A &amp; B &lt;C>", "highway": "primary"},
        ),
        element("way", 'id="2"', [D, B, E], {}),
        element("way", 'id="3"', [F, G, H], {"topo:layer": 2}),
        element("way", 'id="4"', [C, RAMP], {"topo:layer": 2, "topo:layer:start": 1}),
        element("way", 'id="7"', [A, D, E, A], {"area": "True", "lanes": 0}),
        "</osm>\n",
    ]
)


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(
        spark, write_tables(tmp_path, input_ways=WAYS, input_points=POINTS)
    )


def test_cli_converts_and_exports(spark, store, tmp_path):
    (tmp_path / "config.json").write_text(building.TEXT_CONFIG)
    common_args = ["-d", store.folder, "-o", str(tmp_path / "out.osm")]
    assert "2 rows refused" in run(
        spark,
        build_parser().parse_args(
            ["convert", "-c", str(tmp_path / "config.json"), *common_args]
        ),
    )
    expected_bounds = {
        "minlat": "42.532012",
        "minlon": "-4.845629",
        "maxlat": "51.811700",
        "maxlon": "9.241046",
    }
    assert (
        parse_osm_file(tmp_path / "out.osm")[0].find("bounds").attrib == expected_bounds
    )

    options = [
        "--quotes",
        "escape",
        "--user",
        "O'Neil & <co>",
        "topo_nodes",
        "topo_ways",
        "topo_links",
    ]
    assert run(
        spark, build_parser().parse_args(["export", *common_args, *options])
    ).startswith("9 nodes and 5 ways")
    way = parse_osm_file(tmp_path / "out.osm")[0].find("way")
    assert (way.get("user"), way.find("tag").get("v")) == (
        "O'Neil & <co>",
        'A & "B" <C>',
    )


def test_cli_runs_job(spark, store, tmp_path):
    args = build_parser().parse_args(
        ["job", "rejected_inputs", "-d", store.folder, "-o", str(tmp_path / "out")]
    )
    assert run(spark, args).startswith("2 rows")
    assert (tmp_path / "out" / "quarantine.parquet").exists()


def test_accepts_extra_columns_map_tags_and_custom_layer_key(spark):
    ways_df = spark.sql(
        "SELECT 1 AS OSM_ID, 'u' AS arc_uuid, 'POINT(2 48)' AS geom, map('level', 2) AS tags, 0 AS extra"
    )
    assert collect_rows(
        connect(
            schemas.conform(ways_df, schemas.WAYS), grid=Grid(layer_key="level")
        ).nodes
    ) == [(2 * A, 2.0, 48.0, None)]


def test_job_uses_config_grid_and_job_specific_options(spark, store, tmp_path):
    config_path = tmp_path / "config.json"
    config_path.write_text(
        building.TEXT_CONFIG.replace("{", '{"layer_key": "level", ', 1)
    )
    common_args = [
        "-d",
        store.folder,
        "-o",
        str(tmp_path / "out"),
        "-c",
        str(config_path),
    ]
    assert run(
        spark, build_parser().parse_args(["job", "rejected_inputs", *common_args])
    ).startswith("1 rows")
    assert run(
        spark,
        build_parser().parse_args(
            ["job", "prime_sweep", "--primes", "[7, 11]", *common_args]
        ),
    ).startswith("2 rows")


def test_lazy_topology_applies_point_tags_and_supports_network_operators(store):
    topology = connect(store.load("input_ways"), store.load("input_points"))
    tagged_df = topology.nodes.where("tags IS NOT NULL").select("node_id", "tags")
    assert_same_rows(
        tagged_df, [(A, "{}"), (B, '{"name":"X & Y"}'), (C, '{"ref":"a"}')]
    )
    assert_same_rows(
        find_connected_components(Network(topology))
        .where("NOT is_main")
        .select("node_id"),
        [(F,), (G,), (H,)],
    )


def test_rejects_way_with_null_id(spark):
    ways_df = spark.sql(
        "SELECT bigint(NULL) AS osm_id, 'u' AS arc_uuid, 'POINT(2 48)' AS geom, '{}' AS tags"
    )
    assert connect(ways_df).links.isEmpty()
    assert rejected_ways(ways_df, validate_ways(ways_df)).first().reason == "no_id"


def test_detects_duplicate_keys(store):
    topology = connect(store.read("input_ways", schemas.WAYS))
    with_duplicates = replace(
        topology, ways=topology.ways.union(topology.ways.where("way_id = 3"))
    )
    assert collect_rows(topology_key_violations(with_duplicates)) == [
        ("way_key", "3", 2)
    ]
    with pytest.raises(ValueError, match="way_key"):
        require_unique_keys(with_duplicates)


def test_accepted_and_rejected_counts_sum_to_input_count(spark, odd, tmp_path):
    input_quality.rejected_inputs(spark, odd, str(tmp_path))
    tables = ReferenceTables(odd)
    rejected_counts = {
        source: sum(row[-1] for row in raw.rejected_inputs(tables) if row[0] == source)
        for source in ("way", "point")
    }
    totals = {"way": len(tables.input_ways), "point": len(tables.input_points)}
    actual = pq.read_table(tmp_path / "intake_counts.parquet").to_pylist()
    assert_same_rows(
        (row.values() for row in actual),
        [(source, totals[source] - n, n) for source, n in rejected_counts.items()],
    )


def test_merge_assigns_unique_ids_and_preserves_source_ids(spark, odd, tmp_path):
    building.merge_two_sources(spark, odd, str(tmp_path))
    store = FolderStore(spark, tmp_path)
    tables = ReferenceTables(odd)
    require_unique_keys(read_topology(store))
    source_keys = [("input", way_id) for way_id in sorted(tables.built.sound)] + [
        ("binary", way_id)
        for way_id in sorted(raw.ReferenceTopology(tables.binary_ways).sound)
    ]
    assert_same_rows(
        store.load("topo_ways").select("way_id", "source", "source_id"),
        [(new_id, *key) for new_id, key in enumerate(source_keys, 1)],
    )
    assert {row.source for row in store.load(DEFAULT_NAMES.rejects).collect()} == {
        "input",
        "binary",
    }
