"""Tests for exported files, verified with independent parsers."""

import struct
import zlib
from pathlib import Path

import pytest
from google.protobuf.empty_pb2 import Empty
from google.protobuf.unknown_fields import UnknownFieldSet

from tests.brute_force import feeds, raw, stored, terms
from tests.brute_force.tables import ReferenceTables
from tests.comparing import (
    assert_job_matches_reference,
    assert_same_rows,
    parse_osm_file,
    collect_rows,
    settings,
)
from tests.odd_tables import write_tables
from waymesh.operators.document import page, paginate_refs
from waymesh.operators.network import Network
from waymesh.plans import editing, exporting
from waymesh.sources.dataset import stored_topology
from waymesh.sources.files import Files
from waymesh.sources.single_file import (
    DIRECT_COPY_BYTES,
    SERIAL_COPY,
    ParallelConcatUnsupported,
    write_single_file,
)
from waymesh.sources.stores import FolderStore

# Synthetic corruptions of an OSM XML file.
CORRUPTIONS = {
    "cut short": lambda text: text.removesuffix("</osm>\n"),
    "unclosed": lambda text: text.replace("\n\t</way>", "", 1),
    "wrong closer": lambda text: text.replace("</way>", "</node>", 1),
    "bare ampersand": lambda text: text.replace("&amp;amp;", "&amp", 1),
    "out of order": lambda text: text.replace('<node id="0"', f'<node id="{2**62}"'),
    "no declaration": lambda text: text.partition("\n")[2],
}


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(spark, tmp_path):
    (tmp_path / "out.txt").write_text("earlier")
    with pytest.raises(Exception, match="lost"):
        write_single_file(
            spark.range(8).selectExpr("if(id = 5, raise_error('lost'), 'line')"),
            str(tmp_path / "out.txt"),
        )
    assert (tmp_path / "out.txt").read_text() == "earlier"
    assert [path.name for path in tmp_path.iterdir() if path.is_file()] == ["out.txt"]


@pytest.mark.parametrize("system", ["shared mount", "splicing store", "plain store"])
def test_serial_concat_requires_opt_in(spark, tmp_path, monkeypatch, system):
    def fake_splice(files, first, others):
        parts = [
            Path(path.replace("viewfs://store/out", str(tmp_path)))
            for path in (first, *others)
        ]
        parts[0].write_bytes(b"".join(part.read_bytes() for part in parts))

    lines_df = spark.range(0, 100, 1, 4).selectExpr("string(id)")
    path = f"{tmp_path if system == 'shared mount' else 'viewfs://store/out'}/out.txt"
    mount_conf = {
        "fs.viewfs.mounttable.store.link./out": f"file://{tmp_path}",
        "fs.viewfs.impl.disable.cache": True,
    }
    with settings(spark, mount_conf | {DIRECT_COPY_BYTES: 0, SERIAL_COPY: False}):
        monkeypatch.setattr(
            Files, "can_splice", lambda files, path: system == "splicing store"
        )
        monkeypatch.setattr(Files, "splice", fake_splice)
        if system == "plain store":
            with pytest.raises(ParallelConcatUnsupported):
                write_single_file(lines_df, path)
            assert not list(tmp_path.iterdir())
            spark.conf.set(SERIAL_COPY, True)
        else:
            monkeypatch.delattr(Files, "stream_together")
        write_single_file(lines_df, path)
    assert (tmp_path / "out.txt").read_text() == "".join(
        f"{number}\n" for number in range(100)
    )


def test_overwritten_file_is_readable_across_concat_strategies(spark, tmp_path):
    path = str(tmp_path / "out.txt")
    for row_count, direct_copy_bytes in [
        (300, 1 << 20),
        (5000, 0),
        (3, 0),
        (700, 1 << 20),
    ]:
        lines_df = spark.range(row_count, 2 * row_count, 1, 7).selectExpr("string(id)")
        with settings(spark, {DIRECT_COPY_BYTES: direct_copy_bytes}):
            write_single_file(lines_df, path)
        assert collect_rows(spark.read.text(path)) == collect_rows(lines_df)


def test_each_zone_file_is_ordered_tagged_and_self_contained(
    crowded, odd, empty, tmp_path
):
    exporting.zone_extracts(crowded, odd, str(tmp_path))
    (extracts_dir,) = tmp_path.glob("extracts-*")
    tables = ReferenceTables(odd)
    zones = terms.group(stored.zone_extracts(tables), lambda row: row[0])
    assert {path.name for path in extracts_dir.glob("[!.]*")} == {
        f"zone-{zone}.osm" for zone in zones
    }
    for zone, members in zones.items():
        nodes = {
            id_: (tables.places[id_], tables.places[id_].tags)
            for _, kind, id_, _ in members
            if kind == "node"
        }
        ways = {
            id_: (tables.courses[id_], tables.ways[id_].tags)
            for _, kind, id_, _ in members
            if kind == "way"
        }
        assert parse_osm_file(extracts_dir / f"zone-{zone}.osm")[
            1
        ] == raw.list_element_rows(nodes, ways)

    manifest_df = (
        FolderStore(crowded, tmp_path).load("zone_manifest").select("zone_id", "path")
    )
    assert_same_rows(
        manifest_df, [(zone, f"file:{extracts_dir}/zone-{zone}.osm") for zone in zones]
    )
    assert exporting.zone_extracts(crowded, empty, str(tmp_path)).isEmpty()
    assert FolderStore(crowded, tmp_path).load("zone_manifest").isEmpty()


def test_tiles_are_self_contained_and_overwrite_previous_export(
    spark, crowded, small, odd, tmp_path
):
    exporting.tile_export(spark, small, str(tmp_path))
    manifest = exporting.tile_export(crowded, odd, str(tmp_path)).collect()
    assert len(list(tmp_path.glob("tiles.parquet/tile_x=*/tile_y=*"))) == len(manifest)
    for tile in manifest:
        elements = spark.read.parquet(
            f"{tmp_path}/tiles.parquet/tile_x={tile.tile_x}/tile_y={tile.tile_y}"
        ).collect()
        node_ids = {element.id for element in elements if element.kind == "node"}
        assert len(node_ids) == tile.home_nodes + tile.guest_nodes
        refs = sorted(
            (row.id, row.step, row.ref) for row in elements if row.kind == "ref"
        )
        way_ids = sorted(row.id for row in elements if row.kind == "way")
        assert refs == [
            (way, *step)
            for way in way_ids
            for step in enumerate(ReferenceTables(odd).courses[way], 1)
        ]
        assert node_ids >= {ref for *_, ref in refs}


def fields(message):
    return terms.group(
        UnknownFieldSet(Empty.FromString(message)), lambda field: field.field_number
    )


def test_pbf_framing_matches_spec(spark, tmp_path):
    nodes = [
        (2 * i - 100, i / 1000, -1.5, '{"a": "b"}' if i == 1 else None)
        for i in range(9000)
    ]
    links = [
        (7, node, position, None, None, None)
        for position, node in enumerate([4, -2, 4], 1)
    ]
    data_dir = write_tables(
        tmp_path,
        stored_nodes=nodes,
        stored_ways=[(7, None, None, '{"k": "v"}')],
        stored_links=links,
    )
    assert_job_matches_reference(
        exporting.export_osm_pbf, spark, data_dir, output_dir=data_dir
    )

    blocks = []
    with open(tmp_path / "network.osm.pbf", "rb") as file:
        while length_prefix := file.read(4):
            header = fields(file.read(struct.unpack(">I", length_prefix)[0]))
            blob = fields(file.read(header[3][0].data))
            content = zlib.decompress(blob[3][0].data)
            assert len(content) == blob[2][0].data
            blocks.append((header[1][0].data, fields(content)))
    assert [block_type for block_type, _ in blocks] == [
        b"OSMHeader",
        b"OSMData",
        b"OSMData",
        b"OSMData",
    ]
    assert [feature.data for feature in blocks[0][1][4]] == [
        b"OsmSchema-V0.6",
        b"DenseNodes",
    ]

    dense_nodes = fields(fields(blocks[1][1][2][0].data)[2][0].data)
    assert dense_nodes[1][0].data == b"\xc7\x01" + b"\x04" * 7999
    assert dense_nodes[10][0].data == b"\0\1\2\0" + b"\0" * 7998
    way = fields(fields(blocks[3][1][2][0].data)[3][0].data)
    assert [entry.data for entry in fields(blocks[3][1][1][0].data)[1]] == [
        b"",
        b"k",
        b"v",
    ]
    assert [way[field_number][0].data for field_number in (1, 2, 3, 8)] == [
        7,
        b"\1",
        b"\2",
        bytes([8, 11, 12]),
    ]


def test_applying_change_file_matches_conversion_of_edited_input(spark, odd, tmp_path):
    editing.osm_change_file(spark, odd, str(tmp_path))
    tables, (root, rows) = ReferenceTables(odd), parse_osm_file(
        tmp_path / "changes.osc"
    )
    state = {
        row[1:3]: row[3:]
        for row in raw.list_element_rows(
            *raw.get_osm_elements(raw.ReferenceTopology(tables.input_ways))
        )
    }

    def get_referenced_nodes():
        return {
            ("node", int(ref))
            for _, _, refs, _ in state.values()
            if refs
            for ref in refs.split(",")
        }

    assert (root.tag, root.get("version")) == ("osmChange", "0.6")
    for action, row in zip((block.tag for block in root for _ in block), rows):
        assert (state.pop(row[1:3], None) is None) == (action == "create")
        if action != "delete":
            state[row[1:3]] = row[3:]
        assert get_referenced_nodes() <= state.keys()
    assert state == {
        row[1:3]: row[3:]
        for row in raw.list_element_rows(
            *raw.get_osm_elements(
                feeds.rebuild_topology(tables.input_ways, tables.way_edits)
            )
        )
    }


def test_pagination_follows_export_order_without_splitting_ways(spark, odd):
    tables = ReferenceTables(odd)
    network = Network(stored_topology(spark, odd))
    assert_same_rows(
        page(network.nodes, "node_id", 5, 20).select("seq", "node_id"),
        list(enumerate(sorted(tables.nodes), 1))[20:25],
    )
    expected = [
        (way, ref)
        for way in sorted(tables.ways)[30:40]
        for ref in tables.refs.get(way, [])
    ]
    assert (
        collect_rows(paginate_refs(network, 10, 30).select("way_id", "node_id"))
        == expected
    )
