"""Parse text records into typed rows, reporting the file, line number and cause for each malformed record.

A task cannot know how many lines precede its file split. Lines are therefore given sequential IDs within the split,
and line numbers for malformed records are computed afterwards from a running sum over each file's splits.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from waymesh.functions.frames import with_computed
from waymesh.functions.sql import quoted
from waymesh.sources.schemas import Schema
from waymesh.sources.scratch import stage
from waymesh.sources.stores import Scan

LOCATION_COLUMNS = ["file", "split", "line"]
_SPLIT_KEYS = LOCATION_COLUMNS[:2]


def text_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read each line's `text` with its `file`, its `split` offset, and a `line` ID that is sequential within the split.

    The IDs are not stable across evaluations, so anything derived from them must be staged before it is reused.
    """
    return spark.read.text(path, lineSep=line_sep).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value AS text",
    )


def field_count_error_sql(actual: str, expected: int) -> str:
    """Build a SQL expression for the error code when the `actual` field count differs from `expected`, else null."""
    return f"CASE WHEN {actual} < {expected} THEN 'too_few_fields' WHEN {actual} > {expected} THEN 'too_many_fields' END"


def with_typed_row(
    records_df: DataFrame, schema: Schema, positions: Mapping[str, int]
) -> DataFrame:
    """Cast the strings in `fields` into a typed `row` struct, and record the first `field` whose cast fails.

    Columns missing from `positions` are null.
    """
    raw = {name: f"get(fields, {positions.get(name, -1)})" for name in schema}
    casts = {
        name: f"try_cast({raw[name]} AS {dtype})" for name, dtype in schema.items()
    }
    cast_errors = (
        f"if({raw[name]} IS NOT NULL AND {casts[name]} IS NULL, {quoted(name)}, NULL)"
        for name in schema
    )
    row = struct(*(expr(cast_sql).alias(name) for name, cast_sql in casts.items()))
    typed_df = with_computed(
        records_df, row=row, field=coalesce(*map(expr, cast_errors))
    )
    return typed_df.withColumn(
        "problem", expr("coalesce(problem, if(field IS NULL, NULL, 'bad_value'))")
    )


def stage_records(records_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Stage each record's `row`, or its raw text and `problem`, so it is parsed once and validated on all columns.

    Records flagged `is_skipped` have neither and only contribute to line counts.
    """
    is_malformed = "problem IS NOT NULL AND NOT is_skipped"
    error_fields = "make_valid_utf8(text) AS record, problem, if(problem = 'bad_value', field, NULL) AS field"
    return stage(
        records_df.selectExpr(
            *LOCATION_COLUMNS,
            *extra_cols,
            r"1 + octet_length(text) - octet_length(replace(text, '\n')) AS n_lines",
            "if(problem IS NULL AND NOT is_skipped, row, NULL) AS row",
            f"if({is_malformed}, struct({error_fields}), NULL) AS damage",
        )
    )


def build_scan(staged_df: DataFrame, all_lines_df: DataFrame | None = None) -> Scan:
    """Split staged records into valid and malformed. Pass `all_lines_df` if they cover only part of their files."""
    line_counts_df = (
        staged_df
        if all_lines_df is None
        else all_lines_df.withColumn("n_lines", lit(1))
    )
    splits_df = line_counts_df.groupBy(*_SPLIT_KEYS).agg(
        F.min("line").alias("first"), F.sum("n_lines").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("size")
    offsets_df = splits_df.select(
        *_SPLIT_KEYS, (lines_before + 1 - col("first")).alias("shift")
    )
    errors_df = staged_df.where("damage.problem IS NOT NULL").join(
        offsets_df, _SPLIT_KEYS
    )
    malformed_df = errors_df.selectExpr("damage.*", "file", "line + shift AS line")
    return Scan(staged_df.where("row IS NOT NULL").select("row.*"), malformed_df)
