"""Parallel detection of CSV record boundaries, using multiple tasks per file and tolerating malformed input.

A quote opens a field only at the start of the field, and must close it at the end. A record is *valid* if it follows
this rule and has the expected field count. A sequential parser makes one decision per line: if a valid record starts
there, it consumes the whole record; otherwise only that line is malformed and parsing resumes on the next.

A split cannot tell whether it starts inside a record, or how a record that extends past it ends. Each split is
therefore parsed for both start states from a small per-line summary, and one pass over each file's split boundaries
selects the correct results. Long splits are divided into *sections* that are handled the same way, so memory use is
independent of split size. Only lines that may belong to a multiline record are shuffled. *Commas* refers to whichever
delimiter is in use.
"""

import csv
import math
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, left, length, when, xxhash64

from waymesh.functions.frames import union_all, with_computed
from waymesh.functions.ragged import sizes_to_offsets
from waymesh.functions.sql import let, quoted
from waymesh.sources.schemas import standard_name
from waymesh.sources.scratch import stage, stage_measured
from waymesh.sources.text_records import (
    LOCATION_COLUMNS,
    field_count_error_sql,
    text_lines,
)

# Parser state at the end of the text: record complete, inside a quoted field, or malformed.
_CLOSED, _OPEN, _BROKEN = range(3)

_CONTENT = '(?:[^"]++|"")*+'
_SECTION = ["file", "split", "section"]
_SECTION_LINES = 1 << 16
_DELIMITERS = ",;\t|"
_HEADER_CHARACTERS = 100_000


class CsvHeader(NamedTuple):
    """A header's `text`, `delimiter` and number of `fields`, and the `positions` of the requested columns."""

    text: str
    delimiter: str
    fields: int
    positions: dict[str, int]


class _LineSpan(NamedTuple):
    """The lines of a candidate record in one section. `entered` is whether the section is assumed to start mid-record.

    The *head* span covers the section's leading lines that would continue a record from the previous section.
    """

    split: int
    section: int
    first: int
    last: int
    commas: int
    ending: int
    entered: bool = True
    is_head: bool = False


_LINE_SPAN_SCHEMA = """split BIGINT, section BIGINT, first BIGINT, last BIGINT, commas BIGINT, ending BIGINT,
    entered BOOLEAN, is_head BOOLEAN"""


def csv_header(
    spark: SparkSession,
    path: str,
    columns: Collection[str],
    optional: Collection[str] = (),
) -> CsvHeader:
    """Parse a dump's header, using the delimiter (comma, semicolon, tab or pipe) that matches the most `columns`.

    Matching ignores order, case and extra columns. An empty dump is treated as having exactly `columns`.
    """
    first_row = (
        spark.read.text(path)
        .where("value != ''")
        .selectExpr(f"left(value, {_HEADER_CHARACTERS})")
        .first()
    )
    text = first_row[0] if first_row else ",".join(columns)
    expected = {standard_name(column): column for column in columns}
    candidates = {
        delimiter: [
            standard_name(name.strip())
            for name in next(csv.reader([text], delimiter=delimiter))
        ]
        for delimiter in _DELIMITERS
    }
    delimiter, names = max(
        candidates.items(), key=lambda candidate: len(expected.keys() & candidate[1])
    )
    for name, column in expected.items():
        if names.count(name) > 1 or (name not in names and column not in optional):
            raise ValueError(
                f"the header of {path} must name {column} once: {text[:200]!r}"
            )
    return CsvHeader(
        text,
        delimiter,
        len(names),
        {expected[name]: i for i, name in enumerate(names) if name in expected},
    )


def csv_records(
    spark: SparkSession, path: str, fields: int, delimiter: str = ","
) -> DataFrame:
    """Return the `text`, start location (as in `text_lines`) and any `problem` of each record or malformed line.

    Valid CSV is always parsed as such. An unclosed quote therefore consumes the following lines if the next quote
    happens to close it and the resulting record has the expected field count.
    """
    lines = with_computed(
        text_lines(spark, path, "\n"), alone=_parse_state("text", delimiter)
    )
    has_open_quote = col("alone.ending") == _OPEN
    lines, metrics = stage_measured(lines, openers=count_if(has_open_quote))
    if not metrics["openers"]:
        return _single_line_records(lines, fields)

    lines = with_computed(
        lines, onward=_parse_state("""concat('"', text)""", delimiter)
    )
    maybe_multiline = has_open_quote | (col("onward.ending") != _BROKEN)
    record_spans = _multiline_records(
        lines.withColumn("file", xxhash64("file")), fields - 1
    )
    record_lines = record_spans.selectExpr(
        "record", "explode(sequence(first, last)) AS line"
    )
    assigned = stage(lines.where(maybe_multiline).join(record_lines, "line", "left"))
    multiline = assigned.where("record IS NOT NULL").groupBy("file", "record")
    multiline = multiline.agg(
        expr("min(struct(split, line)) AS place"),
        _strip_carriage_return(
            expr(
                r"array_join(sort_array(collect_list(struct(split, line, text))).text, '\n')"
            )
        ),
    )
    single_lines = union_all(
        lines.where(~maybe_multiline), assigned.where("record IS NULL")
    )
    return union_all(
        _single_line_records(single_lines, fields),
        multiline.select("file", "place.*", "text"),
    )


def _parse_state(text: str, delimiter: str) -> Column:
    """Return a struct with the text's field delimiter count (`commas`) and final parser state (`ending`).

    Complete fields are reduced to their delimiters and an open field to its quote. A longer remainder is malformed.
    """
    field_pattern = rf'\G(?:(?:"{_CONTENT}"(?:\r\z)?|[^"{delimiter}][^{delimiter}]*+|)([{delimiter}]|\z)|("){_CONTENT}\z)'
    remainder_len = f"octet_length(ltrim({quoted(delimiter)}, marks))"
    state_sql = f"named_struct('commas', octet_length(marks) - {remainder_len}, 'ending', least({remainder_len}, {_BROKEN}))"
    return expr(
        let(
            "marks",
            f"regexp_replace({text}, {quoted(field_pattern)}, '$1$2')",
            state_sql,
        )
    )


def _strip_carriage_return(text: Column) -> Column:
    return (
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("text")
    )


def _single_line_records(lines: DataFrame, fields: int) -> DataFrame:
    error_sql = f"""CASE alone.ending WHEN {_OPEN} THEN 'unclosed_quote' WHEN {_BROKEN} THEN 'stray_quote'
        ELSE {field_count_error_sql("alone.commas + 1", fields)} END AS problem"""
    return lines.select(
        *LOCATION_COLUMNS, _strip_carriage_return(col("text")), expr(error_sql)
    )


def _multiline_records(lines: DataFrame, expected_commas: int) -> DataFrame:
    """Return the `first` and `last` line of each valid multiline `record` in every section that it spans."""
    lines = lines.withColumn("section", expr(f"line div {_SECTION_LINES}"))
    sections = lines.select(*_SECTION, "line", "alone", "onward").groupBy(*_SECTION)
    spans = stage(
        sections.applyInArrow(
            lambda section: _read_section(section, expected_commas),
            f"file BIGINT, {_LINE_SPAN_SCHEMA}",
        )
    )
    is_inner = ~col("is_head") & (col("ending") == _CLOSED)
    boundary_spans = spans.where(~is_inner).groupBy("file")
    linked_schema = f"file BIGINT, {_LINE_SPAN_SCHEMA}, record BIGINT"
    linked = stage(
        boundary_spans.applyInArrow(
            lambda group: _link_sections(group, expected_commas), linked_schema
        )
    )
    start_states = linked.where("is_head").selectExpr(*_SECTION, "true AS is_entered")
    inner = (
        spans.where(is_inner)
        .join(start_states, _SECTION, "left")
        .where("entered = (is_entered IS NOT NULL)")
    )
    return inner.selectExpr("first AS record", "first", "last").union(
        linked.select("record", "first", "last")
    )


def _read_section(lines: pa.Table, expected_commas: int) -> pa.Table:
    """Return a section's head span and, for both start states, its valid records and those still open at its end."""
    lines = lines.sort_by("line").flatten()
    line_ids = lines["line"].to_numpy()
    split = lines["split"][0].as_py()
    section = lines["section"][0].as_py()
    end_states = lines["onward.ending"].to_numpy()
    commas_before = sizes_to_offsets(lines["onward.commas"].to_numpy())
    opening_rows = np.flatnonzero(lines["alone.ending"].to_numpy() == _OPEN)

    # Extend the head span and each span that opens a quote to the next line that does not leave a quote open.
    starts = np.r_[0, opening_rows + 1]
    stops = np.r_[np.flatnonzero(end_states != _OPEN), len(line_ids)]
    next_stops = stops[np.searchsorted(stops, starts)]
    last_rows = np.minimum(next_stops, len(line_ids) - 1)
    comma_counts = (
        np.r_[0, lines["alone.commas"].to_numpy()[opening_rows]]
        + commas_before[last_rows + 1]
        - commas_before[starts]
    )
    columns = (
        line_ids[np.r_[0, opening_rows]],
        line_ids[last_rows],
        comma_counts,
        np.r_[end_states, _OPEN][next_stops],
    )
    head, *candidates = map(
        partial(_LineSpan, split, section), *(column.tolist() for column in columns)
    )

    spans = [head._replace(is_head=True)]
    for starts_in_record in (False, True):
        last_consumed = head.last if starts_in_record else -1
        open_spans = {}
        for candidate in candidates:
            if candidate.first > last_consumed and (
                candidate.ending,
                candidate.commas,
            ) == (_CLOSED, expected_commas):
                spans.append(candidate._replace(entered=starts_in_record))
                last_consumed = candidate.last
            elif (
                candidate.first > last_consumed
                and candidate.ending == _OPEN
                and candidate.commas <= expected_commas
            ):
                open_spans.setdefault(
                    candidate.commas, candidate._replace(entered=starts_in_record)
                )
        spans += open_spans.values()
    file_ids = pa.repeat(lines["file"][0], len(spans))
    return pa.table(
        [file_ids, *map(pa.array, zip(*spans))], ["file", *_LineSpan._fields]
    )


def _link_sections(boundary_spans: pa.Table, expected_commas: int) -> pa.Table:
    """Return a file's head spans and open spans that combine into valid records, each with its `record` id."""
    boundary_spans = boundary_spans.sort_by(
        [("split", "ascending"), ("section", "ascending")]
    )
    spans = [
        _LineSpan(**row) for row in boundary_spans.drop_columns("file").to_pylist()
    ]
    head_rows = [row for row, span in enumerate(spans) if span.is_head]
    tail_rows = {
        (tail.split, tail.section, tail.entered, tail.commas): row
        for row, tail in enumerate(spans)
        if not tail.is_head
    }

    # Backward pass: for each section, count the commas that later sections add to an open record before closing it.
    commas_ahead = [math.inf]
    for head in (spans[row] for row in reversed(head_rows[1:])):
        commas_ahead.append(
            head.commas
            + {_CLOSED: 0, _OPEN: commas_ahead[-1], _BROKEN: math.inf}[head.ending]
        )

    record_id, record_by_row = None, {}
    for row, remaining_commas in zip(head_rows, reversed(commas_ahead)):
        head = spans[row]
        starts_in_record = record_id is not None
        if starts_in_record:
            record_by_row[row] = record_id
        if not starts_in_record or head.ending == _CLOSED:
            record_id, tail = None, tail_rows.get(
                (
                    head.split,
                    head.section,
                    starts_in_record,
                    expected_commas - remaining_commas,
                )
            )
            if tail is not None:
                record_id = record_by_row[tail] = spans[tail].first
    return boundary_spans.take(pa.array(list(record_by_row), pa.int64())).append_column(
        "record", pa.array(record_by_row.values(), pa.int64())
    )
