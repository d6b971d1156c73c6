"""Tests for CSV, JSON Lines and COPY text dumps. All malformed records are synthetic."""

import csv
import io
import random
import re

import pyarrow as pa
import pytest

from tests.brute_force import raw
from tests.brute_force.tables import ReferenceTopology, ReferenceTables
from tests.comparing import (
    assert_same_rows,
    parse_osm_file,
    get_executed_plan,
    collect_rows,
    settings,
)
from waymesh.__main__ import build_parser, run
from waymesh.plans import building
from waymesh.plans.input_quality import dump_report
from waymesh.sources import csv_records as record_finder
from waymesh.sources import schemas
from waymesh.sources.csv_records import csv_records
from waymesh.sources.dataset import read_table
from waymesh.sources.dump_script import DumpScript
from waymesh.sources.dumps import DumpStore, read_dump, write_dump

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def override_split_size(spark, size):
    return settings(spark, {SPLIT_BYTES: size, "spark.sql.files.maxPartitionNum": 8})


def csv_text(rows, **dialect):
    csv.writer(buffer := io.StringIO(), **dialect).writerows(rows)
    return buffer.getvalue()


@pytest.mark.parametrize("dump_format", ["copy", "csv", "json"])
def test_dump_round_trip_is_lossless(spark, tmp_path, dump_format):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        " a,b ",
        "a\nb",
        "a\r\nb\r",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#",
        "é🚧\t",
        "x" * 50_000,
        "\\.",
        "\b\f\v",
        "\\x41\\101",
        ',"\n",',
        "\n\n",
    ]
    rows = [
        {"osm_id": i, "arc_uuid": text, "geom": texts[i - 1], "tags": text}
        for i, text in enumerate(texts)
    ]
    write_dump(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        str(tmp_path / "dump"),
        dump_format,
    )
    dump = read_dump(spark, str(tmp_path / "dump"), dump_format, schemas.WAYS)
    assert_same_rows(dump.rows, (row.values() for row in rows))
    assert dump.unreadable.isEmpty()


def test_multiline_csv_is_read_across_split_boundaries(spark, tmp_path):
    rows = [
        (i, "u", "line\n" * (i % 90) + "end", '{"a": "b\r\n"}')
        for i in range(0, 200, 7)
    ]
    with open(tmp_path / "ways.csv", "w", newline="") as file:
        csv.writer(file).writerows([schemas.WAYS, *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 401}):
        assert_same_rows(
            read_dump(spark, str(tmp_path), "csv", schemas.WAYS).rows, rows
        )
    with pytest.raises(ValueError, match="header"):
        read_dump(spark, str(tmp_path), "csv", schemas.TOPOLOGY_WAYS)


def test_build_from_dumps_matches_build_from_tables(spark, odd, tmp_path):
    write_dump(read_table(spark, odd, "input_ways"), str(tmp_path / "ways"), "csv")
    write_dump(read_table(spark, odd, "input_points"), str(tmp_path / "points"), "json")
    result_df = building.build_from_dumps(
        spark, str(tmp_path / "ways"), str(tmp_path / "points")
    )
    assert_same_rows(result_df, raw.build_from_dumps(ReferenceTables(odd)))


VALID_ROW_FACTORIES = {
    "bare": lambda osm_id: (osm_id, "u", "POINT(1 2)", "{}"),
    "quoted": lambda osm_id: (osm_id, "u", "LINESTRING(1 2,3 4)", '{"a": 1}'),
    "long": lambda osm_id: (
        osm_id,
        "u",
        "LINESTRING(1 2,\n3 4)",
        '{\n"a": 1,\n\n"b": "c,d,e,f"\n}',
    ),
}
MALFORMED_LINES = [
    '7,u,"LINESTRING(1 2,3',
    '7,u,POINT(1 2),"{""a"": ',
    '7,u,"5" pipe",{}',
    '"',
    "7,u",
    "x,u,g,{}",
    ",,,,",
]


@pytest.mark.parametrize("split_bytes", [257, 4099, 1 << 27])
def test_malformed_csv_record_does_not_affect_other_records(
    spark, tmp_path, split_bytes
):
    rows = []
    for style, make_row in VALID_ROW_FACTORIES.items():
        for i, injected_line in enumerate([*MALFORMED_LINES, '77777,u,5" pipe,{}']):
            valid_rows = list(map(make_row, range(1000)))
            text = f"{csv_text([schemas.WAYS, *valid_rows[:10]])}{injected_line}\r\n{csv_text(valid_rows[10:])}"
            (tmp_path / f"{style}-{i}.csv").write_bytes(text.encode())
            rows += valid_rows
    with override_split_size(spark, split_bytes):
        dump = read_dump(spark, str(tmp_path), "csv", schemas.WAYS)
    assert_same_rows(
        dump.rows, rows + [(77777, "u", '5" pipe', "{}")] * len(VALID_ROW_FACTORIES)
    )
    assert_same_rows(
        dump.unreadable.select("record"),
        zip(MALFORMED_LINES * len(VALID_ROW_FACTORIES)),
    )


def parse_records_sequentially(text, num_fields):
    """Yield (record, is_valid) pairs by scanning the whole file with a single regex."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\n][^,\n]*+|)'
    for match in re.finditer(
        rf"({field_pattern}(?:,{field_pattern}){{{num_fields - 1}}}\r?)\n|(.*)\n", text
    ):
        yield match[match.lastindex].removesuffix("\r"), match.lastindex == 1


@pytest.mark.parametrize("split_bytes, fields", [(5, 3), (23, 2), (301, 3)])
def test_records_match_sequential_parser_across_splits(
    spark, tmp_path, split_bytes, fields
):
    rng = random.Random(split_bytes)
    tokens = [
        '"',
        '"',
        ',"',
        '",',
        '","',
        '"\n',
        '\n"',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "a",
        "é",
    ]
    texts = ["".join(rng.choices(tokens, k=700)) + "\n" for _ in range(4)]
    # Each of these lines can either open or close a record; only parsing from the start of the file determines which.
    texts += [f'{"," * (fields - 1)}"\n' * num_lines for num_lines in (200, 201)]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    with override_split_size(spark, split_bytes):
        records_df = csv_records(spark, str(tmp_path), fields)
    expected = [
        record for text in texts for record in parse_records_sequentially(text, fields)
    ]
    assert sum("\n" in record for record, _ in expected) > 220
    assert_same_rows(records_df.selectExpr("text", "problem IS NULL"), expected)


def test_large_split_is_processed_in_bounded_groups(spark, tmp_path, monkeypatch):
    grouped_data_cls = type(spark.range(0).groupBy())
    original_apply = grouped_data_cls.applyInArrow

    def apply_with_size_check(grouped_data, func, schema):
        def check_size_and_call(table):
            assert len(table) < 100_000
            return func(table)

        return original_apply(grouped_data, check_size_and_call, schema)

    monkeypatch.setattr(grouped_data_cls, "applyInArrow", apply_with_size_check)
    (tmp_path / "long.csv").write_text('1,"a\nb\nc"\n' * 50_000)
    records_df = csv_records(spark, str(tmp_path), 2)
    assert collect_rows(records_df.groupBy("split", "text", "problem").count()) == [
        (0, '1,"a\nb\nc"', None, 50_000)
    ]


@pytest.mark.parametrize("section_lines", [1, 7])
def test_records_match_sequential_parser_across_sections(
    spark, tmp_path, monkeypatch, section_lines
):
    tokens = [
        '"',
        '"',
        ',"',
        '",',
        '","',
        '"\n',
        '\n"',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "a",
    ]
    text = (
        "".join(random.Random(section_lines).choices(tokens, k=1500))
        + "\n"
        + ',,"\n' * 41
    )
    (tmp_path / "random.csv").write_bytes(text.encode())
    monkeypatch.setattr(record_finder, "_SECTION_LINES", section_lines)
    with override_split_size(spark, 200):
        records_df = csv_records(spark, str(tmp_path), 3)
    assert_same_rows(
        records_df.selectExpr("text", "problem IS NULL"),
        parse_records_sequentially(text, 3),
    )


def test_single_line_csv_records_are_read_in_parallel_without_shuffle(spark, tmp_path):
    (tmp_path / "ways.csv").write_text(
        csv_text(map(VALID_ROW_FACTORIES["quoted"], range(1000)))
    )
    with settings(spark, {SPLIT_BYTES: 5000}):
        records_df = csv_records(spark, str(tmp_path / "ways.csv"), 4)
    assert (
        len(records_df.inputFiles()) > 5
        and records_df.where("problem IS NULL").count() == 1000
    )
    assert "Exchange" not in get_executed_plan(records_df)


def test_csv_allows_bom_blank_lines_and_missing_trailing_newline(spark, tmp_path):
    text = '\ufeff"OSM_ID",arc_uuid,geom,tags\n\n1,,"",t\nosm_id,arc_uuid,geom,tags\n2,u,g,"a\nb"\n3,u,g,"cut\noff'
    (tmp_path / "ways.csv").write_text(text)
    valid_rows = [(1, None, "", "t", None), (2, "u", "g", "a\nb", None)]
    malformed_rows = [(*[None] * 4, line) for line in ('3,u,g,"cut', "off")]
    assert_same_rows(
        dump_report(spark, str(tmp_path), "csv"), valid_rows + malformed_rows
    )


def test_copy_text_reads_and_writes_follow_postgresql_format(spark, tmp_path):
    df = spark.createDataFrame(
        [(-1, None, b"\x01\xab", "a\tb\\N\r\n")], "a INT, b STRING, c BINARY, d STRING"
    )
    write_dump(df.coalesce(1), str(tmp_path / "written"), "copy")
    assert (
        next((tmp_path / "written").glob("part-*")).read_text()
        == "-1\t\\N\t01AB\ta\\tb\\\\N\\r\\n\n"
    )

    expected_by_line = {
        "1\t\\N\t\t\\\\N": (1, None, "", "\\N"),
        "2\t\\101\\x42\\7\\xZ\t\\303\\251\\xc3\\xA9\t\\q\\\tx\\N": (
            2,
            "AB\axZ",
            "éé",
            "q\txN",
        ),
        "\\N\tu\tg\t{}": (None, "u", "g", "{}"),
    }
    malformed = [
        "3\tu\tg",
        "4\tu\tg\tt\tmore",
        "x\tu\tg\tt",
        "5\tu\tg\tt\\",
        "6\tu\tg\tt\t\\",
        "7\tu\tg\t\\377",
        "",
    ]
    (tmp_path / "ways.copy").write_bytes(
        "\r\n".join([*malformed, *expected_by_line, "\\.", ""]).encode()
    )
    dump = read_dump(spark, str(tmp_path / "ways.copy"), "copy", schemas.WAYS)
    assert_same_rows(dump.rows, expected_by_line.values())
    assert_same_rows(dump.unreadable.select("record"), zip(malformed))
    with pytest.raises(ValueError, match="cannot be read"):
        DumpStore(spark, tmp_path).read("ways", schemas.WAYS)


def test_cli_converts_dumps_to_psql_loadable_dumps(spark, tmp_path):
    point = "0101000020E610000000000000000000400000000000004840"
    uuid = "123E4567-e89b-12d3-a456-42fc1417400b"
    ways = [
        f"1\t{uuid}\t{geom}\tno JSON\n"
        for geom in (point, point.lower(), f"\\\\x{point.lower()}")
    ]
    (tmp_path / "input_ways.copy").write_text("".join(ways))
    (tmp_path / "input_points.copy").write_text(f'{{"a": "b"}}\textra\t{point}\n')
    (tmp_path / "input_points_columns.txt").write_text(
        "tags STRING, remark STRING, geom STRING"
    )
    (tmp_path / "config.json").write_text(building.TEXT_CONFIG)
    common_args = ["-d", f"dumps:{tmp_path}", "-o", str(tmp_path / "out.osm")]
    assert "; 0 rows refused" in run(
        spark,
        build_parser().parse_args(
            ["convert", "-c", f"{tmp_path}/config.json", *common_args]
        ),
    )
    run(
        spark,
        build_parser().parse_args(
            ["export", *common_args, "topo_nodes", "topo_ways", "topo_links"]
        ),
    )
    node_id = 80092252224641
    elements = [
        (1, "node", node_id, "48", "2", None, "a=b"),
        (2, "way", 1, None, None, str(node_id), ""),
    ]
    assert parse_osm_file(tmp_path / "out.osm")[1] == elements
    assert collect_rows(DumpStore(spark, tmp_path).load("topo_nodes")) == [
        (node_id, 2.0, 48.0, '{"a": "b"}', point)
    ]

    parts = sorted(path.name for path in (tmp_path / "topo_nodes.copy").glob("part-*"))
    assert (tmp_path / "topo_nodes.copy" / "_load.sql").read_text().splitlines()[
        2:
    ] == [
        "BEGIN;",
        "DROP TABLE IF EXISTS topo_nodes;",
        'CREATE TABLE topo_nodes ("node_id" bigint, "lon" double precision, "lat" double precision, "tags" jsonb, '
        '"node" geometry);',
        *(f"\\copy topo_nodes FROM '{part}'" for part in parts),
        'ALTER TABLE topo_nodes ADD PRIMARY KEY ("node_id");',
        "COMMIT;",
    ]
    columns_ddl = '("way_id" bigint, "arc_uuid" uuid, "geom" geometry, "tags" text)'
    assert columns_ddl in (tmp_path / "topo_ways.copy" / "_load.sql").read_text()


PG_DUMP_SCRIPT = """-- PostgreSQL database dump
CREATE TABLE public.input_ways (tags jsonb, osm_id integer NOT NULL, "Seen, by" text, arc_uuid uuid, geom geometry);

COPY public.remarks (remark) FROM stdin;
COPY public.input_ways (osm_id) FROM stdin;
\\.

COPY public.input_ways (tags, osm_id, "Seen, by", arc_uuid, geom) FROM stdin;
{ways}
{{}}\tx\t\\N\tu\t\\N
\\.

COPY archive.remarks (remark) FROM stdin;
\\.
COPY "My maps".input_points (geom, tags) FROM stdin;
0101000020E610000000000000000000400000000000004840\t{{"a": "b"}}
\\.
"""


def test_full_pg_dump_script_is_converted_in_parallel(spark, tmp_path):
    ways = [(way_id, "u", f"LINESTRING(2 48,3 {way_id})", None) for way_id in range(40)]
    text = PG_DUMP_SCRIPT.format(
        ways="\n".join(
            f"\\N\t{way_id}\tme\t{uuid}\t{geom}" for way_id, uuid, geom, _ in ways
        )
    )
    (path := tmp_path / "roads.sql").write_text(text)
    (tmp_path / "config.json").write_text(building.TEXT_CONFIG)
    script = DumpScript(spark, str(path))
    output_args = ["-t", str(tmp_path), "-o", str(tmp_path / "out.osm")]
    with override_split_size(spark, 97):
        summary = run(
            spark,
            build_parser().parse_args(
                [
                    "convert",
                    "-c",
                    f"{tmp_path}/config.json",
                    "-d",
                    str(path),
                    *output_args,
                ]
            ),
        )
        assert_same_rows(script.scan("INPUT_WAYS", schemas.WAYS).rows, ways)
    assert summary.startswith("41 nodes and 40 ways") and "; 1 rows refused" in summary
    assert parse_osm_file(tmp_path / "out.osm")[1][0][3:] == ("48", "2", None, "a=b")
    rejected_row = spark.read.parquet(
        str(tmp_path / "topo_ways_rejects.parquet")
    ).first()
    assert (rejected_row.field, rejected_row.line) == (
        "osm_id",
        1 + text.split("\n").index(rejected_row.record),
    )
    assert collect_rows(script.load("public.remarks")) == [
        ("COPY public.input_ways (osm_id) FROM stdin;",)
    ]
    assert script.exists('"My maps".input_points') and not script.exists(
        "public.input_points"
    )
    with pytest.raises(ValueError, match="2 tables named"):
        script.load("remarks")
    path.write_text(text.removesuffix("\\.\n"))
    with pytest.raises(ValueError, match="cut short"):
        script.load("input_points")
