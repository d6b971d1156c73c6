"""Import any OSM XML 0.6 file into the raw way and point tables used as conversion input."""

import json
import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymesh.functions.sql import quoted
from waymesh.operators.ordering import latest_per_key
from waymesh.operators.skew import salted_join
from waymesh.session import run_concurrently
from waymesh.sources.osm_xml import MalformedDocument
from waymesh.sources.scratch import releasing_scratch, stage_measured
from waymesh.sources.stores import TableStore
from waymesh.sources.xml_chunks import xml_chunks

log = logging.getLogger(__name__)

_KINDS = "node", "way", "relation"
_ELEMENT_SCHEMA = """kind STRING, id BIGINT, lon STRING, lat STRING, refs ARRAY<BIGINT>, tags STRING, is_deleted BOOLEAN,
    chunk STRUCT<split: BIGINT, place: BIGINT>, in_chunk INT, fault STRING"""
_ENCODING = r"""^\?xml[^>]*?\sencoding\s*=\s*["']([-\w.]+)"""


class ImportCounts(NamedTuple):
    ways: int
    points: int
    missing_refs: int
    skipped_relations: int


def read_any_osm_xml(spark: SparkSession, path: str) -> DataFrame:
    """Parse a well-formed OSM XML file into `kind`, `id`, `lon` and `lat` (as strings), `refs` and JSON `tags`.

    Whitespace, quote style and the order of attributes and elements do not matter. Elements are deduplicated by kind
    and id, keeping the last occurrence. Elements that an editor has marked as deleted or invisible are then dropped.
    """
    chunks_df = xml_chunks(spark, path, _KINDS)
    schema = StructType.fromDDL(_ELEMENT_SCHEMA)
    encoding_rows = (
        spark.read.text(path, lineSep="<")
        .selectExpr(f"regexp_extract(value, {quoted(_ENCODING)})")
        .take(2)
    )
    if not encoding_rows:
        raise MalformedDocument(f"{path} is empty, and so not well-formed")
    parsed_df = chunks_df.mapInArrow(
        partial(
            _parse_chunks, encoding_rows[-1][0] or "UTF-8", to_arrow_schema(schema)
        ),
        schema,
    )
    elements_df, metrics = stage_measured(
        parsed_df, fault=expr("min_by(fault, if(fault IS NULL, NULL, chunk))")
    )
    if metrics["fault"]:
        raise MalformedDocument(
            f"{path} is not a well-formed OSM document: {metrics['fault']}"
        )
    latest_df = latest_per_key(
        elements_df.drop("fault"), ["kind", "id"], ["chunk", "in_chunk"]
    )
    return latest_df.where("NOT is_deleted").select(
        "kind", "id", "lon", "lat", "refs", "tags"
    )


def _parse_chunks(
    encoding: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each chunk after adding its missing root tags. All chunks are well-formed if and only if the file is."""
    for batch in batches:
        for chunk_id, text, is_first, is_last in (
            (value.as_py() for value in row) for row in zip(*batch.columns)
        ):
            try:
                parser = ElementTree.XMLParser(encoding=encoding)
                root = ElementTree.fromstring(
                    b"<osm>" * (not is_first) + text + b"</osm>" * (not is_last), parser
                )
                if is_first and (root.tag, root.get("version", "0.6")) != (
                    "osm",
                    "0.6",
                ):
                    raise ValueError("its root is not that of version 0.6")
                rows = [
                    _element_to_row(element)
                    for element in root
                    if element.tag in _KINDS
                ]
                indexed_rows = [
                    row | {"chunk": chunk_id, "in_chunk": index}
                    for index, row in enumerate(rows)
                ]
                yield pa.RecordBatch.from_pylist(indexed_rows, schema)
            except (
                ElementTree.ParseError,
                LookupError,
                ValueError,
                OverflowError,
            ) as error:
                yield pa.RecordBatch.from_pylist(
                    [{"chunk": chunk_id, "fault": repr(error)}], schema
                )


def _element_to_row(element: ElementTree.Element) -> dict:
    tags = {tag.attrib["k"]: tag.attrib["v"] for tag in element.iterfind("tag")}
    return {
        "kind": element.tag,
        "id": int(element.attrib["id"]),
        "lon": element.get("lon"),
        "lat": element.get("lat"),
        "refs": [int(ref.attrib["ref"]) for ref in element.iterfind("nd")],
        "tags": json.dumps(tags, ensure_ascii=False, separators=(",", ":")),
        "is_deleted": element.get("action") == "delete"
        or element.get("visible") == "false",
    }


def way_geometries(elements_df: DataFrame) -> DataFrame:
    """Build a raw way row for each way in `elements_df`, including its `missing_refs` count.

    The geometry uses the refs that resolve to a node with coordinates: a line for several, a point for one, and null
    for none. Coordinate strings are kept verbatim. The UUID encodes the id, so it is unique and stable across imports.
    """
    ways_df = elements_df.where("kind = 'way'")
    refs_df = ways_df.selectExpr("id", "posexplode(refs) AS (position, node_id)")
    node_coords_df = (
        elements_df.where("kind = 'node'")
        .selectExpr("id AS node_id", "concat(lon, ' ', lat) AS pair")
        .dropna()
    )
    ordered_coords = expr(
        "sort_array(collect_list(struct(position, pair))).pair AS pairs"
    )
    way_coords_df = (
        salted_join(refs_df, node_coords_df, "node_id")
        .groupBy("id")
        .agg(ordered_coords)
    )
    return ways_df.join(way_coords_df, "id", "left").selectExpr(
        "id AS osm_id",
        "regexp_replace(format_string('%016x', id), '(.{8})(.{4})(.{4})', '$1-$2-8000-8000-00000000$3') AS arc_uuid",
        "concat(if(size(pairs) = 1, 'POINT(', 'LINESTRING('), array_join(pairs, ','), ')') AS geom",
        "tags",
        "size(refs) - zeroifnull(array_size(pairs)) AS missing_refs",
    )


def tagged_points(elements_df: DataFrame) -> DataFrame:
    """Build a raw point row, including its `node_id`, for each tagged node in `elements_df`."""
    nodes_df = elements_df.where("kind = 'node' AND tags != '{}'")
    return nodes_df.selectExpr(
        "id AS node_id", "concat('POINT(', lon, ' ', lat, ')') AS geom", "tags"
    )


@releasing_scratch()
def import_osm(
    path: str, target: TableStore, ways_table: str, points_table: str
) -> ImportCounts:
    """Overwrite the way and point tables with the contents of an OSM file. A malformed file leaves both unchanged."""
    spark = target.spark
    predicates = {
        "points": "kind = 'node' AND tags != '{}'",
        "relations": "kind = 'relation'",
    }
    elements_df, metrics = stage_measured(
        read_any_osm_xml(spark, path),
        **{name: count_if(expr(predicate)) for name, predicate in predicates.items()},
    )
    ways_df, _ = run_concurrently(
        spark,
        lambda: target.replace(ways_table, way_geometries(elements_df), ["osm_id"]),
        lambda: target.replace(points_table, tagged_points(elements_df)),
    )
    way_count, missing_refs = ways_df.selectExpr(
        "count(*)", "zeroifnull(sum(missing_refs))"
    ).first()
    counts = ImportCounts(
        way_count, metrics["points"], missing_refs, metrics["relations"]
    )
    log.info(
        "imported %d ways and %d points; %d refs were missing and %d relations skipped",
        *counts,
    )
    return counts
