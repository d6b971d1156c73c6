"""Read and write database dump files in COPY text, CSV and JSON Lines formats."""

from collections.abc import Collection, Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count_if,
    expr,
    from_csv,
    from_json,
    get_json_object,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
)

from waymesh.functions.copy_text import END_OF_DATA, parse_copy_fields, format_copy_line
from waymesh.functions.frames import with_computed
from waymesh.functions.wkb import is_hex_wkb_sql, point_ewkb
from waymesh.sources.csv_records import csv_header, csv_records
from waymesh.sources.dialects import PostGis
from waymesh.sources.files import Files
from waymesh.sources.schemas import Schema, conform, ddl, from_ddl
from waymesh.sources.stores import FolderStore, Scan
from waymesh.sources.text_records import (
    field_count_error_sql,
    build_scan,
    stage_records,
    text_lines,
    with_typed_row,
)

DumpFormat = Literal["copy", "csv", "json"]

# RFC 4180 quoting with the database convention for nulls: an unquoted empty field is null and a quoted
# one is an empty string. Spark distinguishes them only if its `nullValue` matches neither, so
# the reader uses a sentinel that cannot occur in database text.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV_WRITE_OPTIONS, "json": {"ignoreNullFields": False}}
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": "_record"}
_CSV_READ_OPTIONS = {"escape": '"', "nullValue": "\0null\0"} | _CORRUPT_RECORD_OPTIONS

# Per-column SQL checks that guarantee PostGIS can load a value as the column's native type.
_LOADS_NATIVELY = {
    "arc_uuid": "arc_uuid RLIKE '(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$'",
    "geom": is_hex_wkb_sql("geom"),
    "tags": r"try_parse_json(tags) IS NOT NULL AND NOT contains(tags, r'\u0000')",
}


def write_dump(
    df: DataFrame, folder: str, dump_format: DumpFormat, mode: str = "error"
) -> None:
    """Write a lossless dump of a table to a new folder. Binary columns are hex-encoded."""
    df = _bytes_as_text(df)
    if dump_format == "copy":
        df.select(format_copy_line(df)).write.mode(mode).text(folder)
    else:
        df.write.mode(mode).format(dump_format).options(
            **_WRITE_OPTIONS[dump_format]
        ).save(folder)


def read_dump(
    spark: SparkSession,
    path: str,
    dump_format: DumpFormat,
    schema: Schema,
    optional: Collection[str] = (),
) -> Scan:
    """Read a dump file or folder in parallel using `schema`. A corrupt record does not affect other records.

    All CSV files must start with the same header, which must include every column not listed in `optional`.
    """
    if dump_format == "csv":
        return build_scan(_staged_csv(spark, path, schema, optional))
    parse = copy_records if dump_format == "copy" else _json_records
    return build_scan(stage_records(parse(text_lines(spark, path), schema)))


def _bytes_as_text(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.hex(name) for name, dtype in df.dtypes if dtype == "binary"}
    )


def copy_records(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse lines of COPY text into records for `stage_records`."""
    error_expr = f"""coalesce(if(fields IS NULL, 'unfinished_escape', NULL), {field_count_error_sql("size(fields)", len(schema))},
        if(is_valid_utf8(concat_ws(' ', fields)), NULL, 'bad_encoding'))"""
    parsed_df = with_computed(lines, fields=parse_copy_fields("text"))
    parsed_df = parsed_df.withColumns(
        {"problem": expr(error_expr), "is_skipped": col("text") == END_OF_DATA}
    )
    return with_typed_row(
        parsed_df, schema, {name: index for index, name in enumerate(schema)}
    )


def _json_records(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse JSON Lines into records. Each non-blank line must be a single JSON object."""
    parsed_df = with_computed(
        lines,
        found=from_json(
            "text", f"{ddl(schema)}, _record STRING", _CORRUPT_RECORD_OPTIONS
        ),
    )
    values = {name: col("found")[name] for name in schema}
    is_corrupt = col("found._record").isNotNull()
    invalid_fields = (
        when(
            is_corrupt
            & value.isNull()
            & get_json_object("text", f"$['{name}']").isNotNull(),
            name,
        )
        for name, value in values.items()
    )
    error_expr = """CASE WHEN NOT is_valid_utf8(text) THEN 'bad_encoding' WHEN found._record IS NULL THEN NULL
        WHEN json_object_keys(text) IS NULL THEN 'no_json_object' ELSE 'bad_value' END"""
    return parsed_df.withColumns(
        {
            "row": struct(*(value.alias(name) for name, value in values.items())),
            "field": coalesce(*invalid_fields),
            "problem": expr(error_expr),
            "is_skipped": btrim("text", lit(" \t")) == "",
        }
    )


def _staged_csv(
    spark: SparkSession, path: str, schema: Schema, optional: Collection[str]
) -> DataFrame:
    """Parse and stage CSV records, skipping blank lines and the repeated headers of concatenated files."""

    def normalize_header(text: Column) -> Column:
        return lower(translate(text, '"\ufeff', ""))

    header = csv_header(spark, path, schema, optional)
    text = col("text")
    is_header = (octet_length(text) < 4 * len(header.text.encode())) & (
        normalize_header(text) == normalize_header(lit(header.text))
    )
    field_names = [f"field_{index}" for index in range(header.fields)]
    options = _CSV_READ_OPTIONS | {"sep": header.delimiter}
    string_schema = ddl(dict.fromkeys([*field_names, "_record"], "STRING"))
    parsed_col = from_csv(
        expr("if(problem IS NULL, text, NULL)"), string_schema, options
    )
    error_expr = """CASE WHEN problem IS NOT NULL THEN problem WHEN NOT is_valid_utf8(text) THEN 'bad_encoding'
        WHEN found._record IS NOT NULL THEN 'bad_value' END"""
    parsed_df = with_computed(
        csv_records(spark, path, header.fields, header.delimiter),
        found=parsed_col,
        is_header=is_header,
    )
    parsed_df = parsed_df.withColumns(
        {
            "fields": array(*(f"found.{name}" for name in field_names)),
            "problem": expr(error_expr),
            "is_skipped": expr("is_header OR text = ''"),
        }
    )
    staged_df = stage_records(
        with_typed_row(parsed_df, schema, header.positions), "is_header", "is_skipped"
    )
    by_file = staged_df.where("is_header OR NOT is_skipped").groupBy("file")
    if (
        mismatch := by_file.agg(expr("min_by(is_header, (split, line)) AS is_named"))
        .where("NOT is_named")
        .first()
    ):
        raise ValueError(f"the header of {mismatch.file} is not {header.text[:200]}")
    return staged_df


class DumpStore(FolderStore):
    """A store backed by dump files, for running conversions without a database connection.

    Each table is a file or folder named `<name>.copy`, `<name>.csv` or `<name>.json`. Its schema comes from the sidecar
    file `<name>_columns.txt` if present, otherwise from the caller. COPY text must have exactly those columns, in order.

    Tables are written in COPY format. Those with `lon` and `lat` get an extra point column, `node`. Each dump includes
    a psql script, `_load.sql`, which replaces the database table with the part files in the same folder.
    """

    def path(self, name: str) -> str:
        paths = [
            f"{self.folder}/{name}.{dump_format}"
            for dump_format in get_args(DumpFormat)
        ]
        return next(filter(Files(self.spark).exists, paths), paths[0])

    def _columns(self, name: str) -> Schema | None:
        schema_ddl = self.note(f"{name}_columns")
        return from_ddl(schema_ddl) if schema_ddl else None

    def scan(self, name: str, schema: Schema, optional: Collection[str] = ()) -> Scan:
        path = self.path(name)
        df, corrupt_records = read_dump(
            self.spark,
            path,
            path.rpartition(".")[2],
            self._columns(name) or schema,
            optional,
        )
        return Scan(conform(df, schema, name, optional), corrupt_records)

    def load(self, name: str) -> DataFrame:
        if (schema := self._columns(name)) is None:
            raise ValueError(
                f"a dump does not tell its types: declare them in {name}_columns.txt, or use read"
            )
        return self.read(name, schema)

    def replace(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        if {"lon", "lat"} <= set(df.columns):
            df = df.withColumn("node", point_ewkb("lon", "lat"))
        df, path, observation = (
            _bytes_as_text(df),
            f"{self.folder}/{name}.copy",
            Observation(),
        )
        checks = {
            column: expr(_LOADS_NATIVELY.get(column, "true")) for column in df.columns
        }
        invalid_counts = (
            count_if(col(column).isNotNull() & ~check).alias(column)
            for column, check in checks.items()
        )
        write_dump(
            df.observe(observation, *invalid_counts), path, "copy", mode="overwrite"
        )

        files = Files(self.spark)
        schema = {column: dtype.upper() for column, dtype in df.dtypes}
        non_native_columns = [
            column for column, count in observation.get.items() if count
        ]
        part_files = [
            child.name
            for child in files.children(path)
            if child.name.startswith("part-")
        ]
        files.write_text(
            f"{path}/_load.sql",
            PostGis().load_script(name, schema, non_native_columns, key, part_files),
        )
        self.write_note(f"{name}_columns", ddl(schema))
        return copy_records(text_lines(self.spark, path), schema).select("row.*")
