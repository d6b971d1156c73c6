"""Tests for alternative CSV layouts and the line numbers and causes of malformed records. All bad data is synthetic."""

import gzip
import random
from pathlib import PurePosixPath

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.test_dumps import (
    VALID_ROW_FACTORIES,
    csv_text,
    override_split_size,
    parse_records_sequentially,
)
from waymesh.__main__ import run
from waymesh.operators.validation import rejected_records
from waymesh.sources import schemas
from waymesh.sources.dumps import DumpStore, read_dump

# Per format: the file header, a valid record, a skipped line, and malformed records mapped to (problem, field).
FORMATS = {
    "csv": (
        b"osm_id,arc_uuid,geom,tags\n",
        b'1,u,"a\nb\n\nc",{}',
        b"",
        {
            b'1,u,"cut': ("unclosed_quote", None),
            b'1,u,"5" pipe",{}': ("stray_quote", None),
            b"x,u": ("too_few_fields", None),
            b"1,u,g,t,more": ("too_many_fields", None),
            b'1.5,u,"two\nlines",t': ("bad_value", "osm_id"),
            b"1,u,\xff,t": ("bad_encoding", None),
        },
    ),
    "copy": (
        b"",
        b"1\tu\ta\\nb\\n\\nc\t{}",
        b"\\.",
        {
            b"1\tu\tg\tt\\": ("unfinished_escape", None),
            b"1\tu": ("too_few_fields", None),
            b"1\tu\tg\tt\tmore": ("too_many_fields", None),
            b"9223372036854775808\tu\tg\tt": ("bad_value", "osm_id"),
            b"1\tu\tg\t\\377": ("bad_encoding", None),
        },
    ),
    "json": (
        b"",
        b'{"tags": {}, "osm_id": 1, "more": 2, "arc_uuid": "u", "geom": "a\\nb\\n\\nc"}',
        b" \t",
        {
            b'{"osm_id": 1, "geom": "cut': ("no_json_object", None),
            b'[{"osm_id": 1}]': ("no_json_object", None),
            b"null": ("no_json_object", None),
            b'{"geom": "g", "osm_id": "x"}': ("bad_value", "osm_id"),
            b'{"geom": "\xff"}': ("bad_encoding", None),
        },
    ),
}


@pytest.mark.parametrize("dump_format", FORMATS)
def test_malformed_records_report_file_line_and_cause(spark, tmp_path, dump_format):
    (header, valid, skipped, malformed), rng, expected, valid_count = (
        FORMATS[dump_format],
        random.Random(1),
        [],
        0,
    )
    for name, encode in (
        ("first", bytes),
        ("second", bytes),
        ("third.gz", gzip.compress),
    ):
        content = header
        for record in rng.choices([skipped, *malformed], k=60):
            if record in malformed:
                expected.append(
                    (
                        name,
                        1 + content.count(b"\n"),
                        *malformed[record],
                        record.decode(errors="replace"),
                    )
                )
            content += (
                record + b"\n" + (valid + b"\n") * (copies := rng.randrange(1, 4))
            )
            valid_count += copies
        (tmp_path / name).write_bytes(encode(content))
    with override_split_size(spark, 53):
        valid_df, malformed_df = read_dump(
            spark, str(tmp_path), dump_format, schemas.WAYS
        )
    assert_same_rows(valid_df, [(1, "u", "a\nb\n\nc", "{}")] * valid_count)
    actual = collect_rows(
        malformed_df.select("file", "line", "problem", "field", "record")
    )
    assert_same_rows(
        [(PurePosixPath(file).name, *rest) for file, *rest in actual], expected
    )

    expected_rejects = {
        record: (line, sum(row[-1] == record for row in expected))
        for _, line, *_, record in expected[::-1]
    }
    rejected_df = rejected_records(malformed_df, "way").select(
        "record", "line", "copies"
    )
    assert_same_rows(
        rejected_df, [(record, *rest) for record, rest in expected_rejects.items()]
    )


def test_line_numbers_match_sequential_parser(spark, tmp_path):
    tokens = [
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
    text = "geom,tags\n" + "".join(random.Random(2).choices(tokens, k=2000)) + "\n"
    (tmp_path / "points.csv").write_bytes(text.replace(",", "|").encode())
    line_number, expected = 1, []
    for record, is_valid in parse_records_sequentially(text, 2):
        expected += (
            [(line_number, record.replace(",", "|"))] if record and not is_valid else []
        )
        line_number += 1 + record.count("\n")
    with override_split_size(spark, 7):
        malformed_df = (
            DumpStore(spark, tmp_path).scan("points", schemas.POINTS).unreadable
        )
    assert len(expected) > 300
    assert_same_rows(malformed_df.select("line", "record"), expected)


@pytest.mark.parametrize("delimiter", ",;\t|")
def test_csv_columns_are_resolved_by_header(spark, tmp_path, delimiter):
    rows = [
        (None, None, "a;b|c\td", None),
        *(make_row(i) for make_row in VALID_ROW_FACTORIES.values() for i in range(20)),
    ]
    header = (
        "Tags",
        "seen; by,\tsomeone|else",
        " geom",
        "text",
        "OSM_ID",
        "arc_uuid",
        "text",
    )
    csv_rows = [
        (tags, "me,\nyou", geom, None, osm_id, uuid, "x")
        for osm_id, uuid, geom, tags in rows
    ]
    (tmp_path / "ways.csv").write_bytes(
        csv_text([header, *csv_rows], delimiter=delimiter).encode("utf-8-sig")
    )
    with override_split_size(spark, 311):
        assert_same_rows(DumpStore(spark, tmp_path).read("ways", schemas.WAYS), rows)


def test_header_must_have_required_columns_and_be_unambiguous(spark, tmp_path):
    def write_and_read(name, *texts):
        (folder := tmp_path / f"{name}.csv").mkdir()
        for i, text in enumerate(texts):
            (folder / str(i)).write_text(text)
        return collect_rows(
            DumpStore(spark, tmp_path).read(
                name, schemas.TOPOLOGY_WAYS, optional=["arc_uuid", "geom"]
            )
        )

    assert write_and_read("short", "\ntags;way_id\n{};7\n", "") == [
        (7, None, None, "{}")
    ]
    assert write_and_read("empty", "") == []
    for name, texts, error_pattern in [
        ("lacking", ["way_id,geom\n"], "must name tags once"),
        ("twice", ["way_id,tags,WAY_ID\n"], "must name way_id once"),
        (
            "mixed",
            ["way_id,tags\n1,a\n", "tags,way_id\n2,3\n"],
            r"header of .*mixed\.csv/\d is not",
        ),
        (
            "broken",
            ["way_id,tags\n1,a\nx,b\n"],
            r"bad_value on line 3 of .*broken\.csv/0",
        ),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            write_and_read(name, *texts)
