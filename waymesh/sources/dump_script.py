"""Read tables from a plain-text pg_dump script."""

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from waymesh.functions.copy_text import END_OF_DATA
from waymesh.sources.dumps import copy_records
from waymesh.sources.schemas import Schema, conform, standard_name
from waymesh.sources.scratch import stage
from waymesh.sources.stores import Scan, TableStore, files_version
from waymesh.sources.text_records import build_scan, stage_records, text_lines

_COPY_HEADER = r"^COPY (.+?) \((.*)\) FROM stdin;$"
_IDENTIFIER = re.compile(r'"((?:[^"]|"")*)"|([^\s,."]+)')


class _CopySection(NamedTuple):
    """A COPY block: the parts of the qualified table name, its columns, and the start and end marker lines."""

    name: list[str]
    columns: list[str]
    opening: Row
    closing: Row


def _parse_identifiers(text: str) -> list[str]:
    """Split a column list or qualified name into identifiers, using PostgreSQL's quoting and case-folding rules."""
    return [
        quoted.replace('""', '"') or unquoted.lower()
        for quoted, unquoted in _IDENTIFIER.findall(text)
    ]


class DumpScript(TableStore):
    """A read-only store backed by a plain-text `pg_dump` file. Table names need not be schema-qualified.

    The script is never executed. A table's rows are the lines between its COPY statement and the next end-of-data
    marker. One distributed scan finds these two lines for every table, and only they are collected to the driver.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.path = path
        self._lines: DataFrame | None = None
        self._sections: list[_CopySection] = []

    @contextmanager
    def snapshot(self) -> Iterator["DumpScript"]:
        """Read the script once and reuse it for all tables accessed inside the `with` block."""
        snapshot = copy(self)
        if self._lines is None:
            snapshot._lines = stage(text_lines(self.spark, self.path))
            markers_df = snapshot._lines.where(
                (col("text") == END_OF_DATA) | col("text").like("COPY % FROM stdin;")
            )
            snapshot._sections = list(
                self._sections_of(iter(sorted(markers_df.collect())))
            )
        yield snapshot

    def _sections_of(self, markers: Iterator[Row]) -> Iterator[_CopySection]:
        for start_marker in markers:
            if copy_match := re.match(_COPY_HEADER, start_marker.text):
                if not (
                    end_marker := next(
                        (line for line in markers if line.text == END_OF_DATA), None
                    )
                ):
                    raise ValueError(
                        f"{self.path} is cut short within the rows of {copy_match[1]}"
                    )
                yield _CopySection(
                    _parse_identifiers(copy_match[1]),
                    _parse_identifiers(copy_match[2]),
                    start_marker,
                    end_marker,
                )

    def _matching(self, name: str) -> list[_CopySection]:
        return [
            section
            for section in self._sections
            if section.name[-len(_parse_identifiers(name)) :]
            == _parse_identifiers(name)
        ]

    def _scan_all_columns(self, name: str, column_types: Schema) -> Scan:
        with self.snapshot() as snapshot:
            if len(sections := snapshot._matching(name)) != 1:
                raise ValueError(
                    f"{self.path} holds {len(sections)} tables named {name}"
                )
            ((_, columns, start_marker, end_marker),) = sections
            lower_bound, upper_bound = (
                f"({marker.split}L, {marker.line}L)"
                for marker in (start_marker, end_marker)
            )
            splits_df = snapshot._lines.where(
                col("split").between(start_marker.split, end_marker.split)
            )
            lines_df = splits_df.where(
                f"(split, line) > {lower_bound} AND (split, line) < {upper_bound}"
            )
            schema = {
                column: column_types.get(standard_name(column), "STRING")
                for column in columns
            }
            return build_scan(
                stage_records(copy_records(lines_df, schema)), snapshot._lines
            )

    def scan(self, name: str, schema: Schema, optional: Collection[str] = ()) -> Scan:
        df, corrupt_records = self._scan_all_columns(name, schema)
        return Scan(conform(df, schema, name, optional), corrupt_records)

    def load(self, name: str) -> DataFrame:
        """Load a table with all columns as strings."""
        return self._scan_all_columns(name, {}).whole(name)

    def exists(self, name: str) -> bool:
        with self.snapshot() as snapshot:
            return bool(snapshot._matching(name))

    def version(self, *names: str) -> str:
        return files_version(self.spark, [self.path])

    def replace(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        raise PermissionError(
            f"{self.path} is only read; give {name} another store as its target"
        )
