"""Test helpers for comparing result rows regardless of order."""

import math
from configparser import ConfigParser
from contextlib import contextmanager
from pathlib import Path
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from tests.brute_force import feeds, graphs, raw, stored
from tests.brute_force.tables import ReferenceTables
from waymesh.sources import scratch


def collect_rows(result):
    if isinstance(result, DataFrame):
        return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    return [tuple(row) for row in result]


def _order(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(value) else round(value, 9)
        for value in row
        if isinstance(value, float)
    ]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    actual, expected = sorted(collect_rows(actual), key=_order), sorted(
        collect_rows(expected), key=_order
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(_same, a, b))
    ]
    assert not mismatches and len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)} expected, {len(mismatches)} differ: {mismatches[:2]}"


def assert_job_schema(job_name, result_df):
    expected = ConfigParser()
    expected.read(Path(__file__).with_name("result_columns.ini"))
    assert result_df.dtypes == [
        tuple(column.split()) for column in expected["columns"][job_name].split(",")
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def track_staged_row_counts(monkeypatch):
    """Patch the staging writer and return a list that records the row count of each table it writes."""
    row_counts, original_write = [], scratch._written

    def write_and_count(*args):
        row_counts.append((staged_df := original_write(*args)).count())
        return staged_df

    monkeypatch.setattr(scratch, "_written", write_and_count)
    return row_counts


def get_reference_implementation(job):
    """Return the pure-Python reference implementation of a job, or None if its result is non-deterministic."""
    return next(
        (
            vars(module)[job.__name__]
            for module in (raw, stored, graphs, feeds)
            if job.__name__ in vars(module)
        ),
        None,
    )


def assert_job_matches_reference(job, spark, data_dir, **options):
    assert_same_rows(
        job(spark, data_dir, **options),
        get_reference_implementation(job)(ReferenceTables(data_dir)),
    )


def parse_osm_file(path):
    """Parse an OSM file with an independent XML parser and return its root and rows in the export jobs' format."""
    root = ElementTree.parse(path).getroot()
    rows = []
    for seq, element in enumerate(
        (element for element in root.iter() if element.tag in ("node", "way")), 1
    ):
        refs = ",".join(ref.get("ref") for ref in element.iter("nd")) or None
        tags = "|".join(f"{tag.get('k')}={tag.get('v')}" for tag in element.iter("tag"))
        rows.append(
            (
                seq,
                element.tag,
                int(element.get("id")),
                element.get("lat"),
                element.get("lon"),
                refs,
                tags,
            )
        )
    return root, rows


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
