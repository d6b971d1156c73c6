"""Read and write the OSM PBF format.

A file is a sequence of independent blocks, so each task encodes its own partition of the sorted elements
and the outputs are concatenated. Field numbers follow the format's published `.proto` files.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from waymesh.functions import protobuf as pb
from waymesh.functions.frames import union_all
from waymesh.functions.tags import exported_tags
from waymesh.operators.document import HEADER, NODES, compute_bounds, union_osm_elements
from waymesh.operators.ordering import assign_row_numbers
from waymesh.sources.scratch import stage
from waymesh.sources.single_file import write_single_file

# The format's default coordinate granularity, and block sizes within its recommended limits.
_UNITS_PER_DEGREE = 10_000_000
_NANODEGREES_PER_UNIT = 100
_BLOCK_ELEMENTS = 8000
_BLOCK_BYTES = 8 << 20

# Spark has no binary file sink. Each block is padded to end in this byte, which the text writer then
# emits as the line separator. Similarly, the text reader splits blocks on the leading bytes of their header.
_BLOCK_END = "\0"
_DATA_BLOCK_START = "\n\x07OSMData"


def write_osm_pbf(nodes_df: DataFrame, ways_df: DataFrame, path: str) -> None:
    """Overwrite `path` with a PBF file sorted by kind and id. Nodes need coordinates, and ways their full `refs`."""
    bbox_sql = ", ".join(
        f"bigint(rint({bound} * {_UNITS_PER_DEGREE}))"
        for bound in ("min_lon", "max_lon", "max_lat", "min_lat")
    )
    header_df = compute_bounds(nodes_df).selectExpr(
        f"{HEADER} AS section", f"array_compact(array({bbox_sql})) AS refs"
    )
    elements_df = union_osm_elements(
        nodes_df,
        ways_df.selectExpr("way_id", "refs", "tags", "0 AS chunk", "true AS closes"),
    )
    ordered_df = union_all(header_df, elements_df).withColumn("tags", exported_tags())
    records_df = ordered_df.selectExpr(
        "section",
        "id",
        f"bigint(rint(lon * {_UNITS_PER_DEGREE})) AS lon",
        f"bigint(rint(lat * {_UNITS_PER_DEGREE})) AS lat",
        "refs",
        "tags",
        """aggregate(tags, 10L * coalesce(array_size(refs), 3),
            (total, tag) -> total + 12 + octet_length(tag.key) + octet_length(tag.value)) AS bytes""",
    )
    blocks_df = records_df.mapInArrow(_encode_blocks, "block BINARY")
    write_single_file(blocks_df.select(col("block").cast("string")), path, _BLOCK_END)


def read_osm_pbf(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported file's elements: `seq` (1-based file order), `kind`, `id`, `lat`, `lon`, `refs` and `tags`."""
    blocks_df = spark.read.text(path, lineSep=_DATA_BLOCK_START).selectExpr(
        "_metadata.file_block_start AS run", "binary(value)"
    )
    schema = """run BIGINT, kind STRING, id BIGINT, lat DOUBLE, lon DOUBLE, refs ARRAY<BIGINT>,
        tags ARRAY<STRUCT<key: STRING, value: STRING>>"""
    elements_df = blocks_df.mapInArrow(_decode_blocks, schema).withColumn(
        "in_run", monotonically_increasing_id()
    )
    return assign_row_numbers(stage(elements_df), "seq")[0]


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        while len(batch):
            sections = batch["section"].to_numpy()
            max_rows_by_size = (
                np.searchsorted(np.cumsum(batch["bytes"].to_numpy()), _BLOCK_BYTES) + 1
            )
            row_count = min(
                _BLOCK_ELEMENTS,
                max_rows_by_size,
                np.searchsorted(sections, sections[0], "right"),
            )
            rows = batch.slice(0, row_count)
            batch = batch.slice(row_count)
            block_type, payload = (
                (b"OSMHeader", _encode_header_block(rows))
                if sections[0] == HEADER
                else (b"OSMData", _encode_primitive_block(rows))
            )
            if len(payload) > 4 * _BLOCK_BYTES:
                raise ValueError(
                    f"element {rows['id'][-1]} exceeds the 32 MB that a PBF block may hold"
                )
            block = _frame_block(block_type, payload)
            yield pa.record_batch({"block": [block.removesuffix(_BLOCK_END.encode())]})


def _frame_block(block_type: bytes, payload: bytes) -> bytes:
    blob = pb.single(pb.nested(3, zlib.compress(payload)), pb.number(2, [len(payload)]))
    blob = blob[:-1] + bytes(
        [blob[-1] | 0x80, 0]
    )  # A varint may be padded with a zero byte.
    header = pb.single(pb.nested(1, block_type), pb.number(3, [len(blob)]))
    return struct.pack(">I", len(header)) + header + blob


def _encode_header_block(rows: pa.RecordBatch) -> bytes:
    bounds = pb.zigzag_encode(rows["refs"].flatten().to_numpy() * _NANODEGREES_PER_UNIT)
    bbox = (
        [
            pb.nested(
                1,
                pb.single(
                    *(
                        pb.number(field, [bound])
                        for field, bound in enumerate(bounds, 1)
                    )
                ),
            )
        ]
        if len(bounds)
        else []
    )
    return pb.single(
        *bbox,
        pb.nested(4, b"OsmSchema-V0.6"),
        pb.nested(4, b"DenseNodes"),
        pb.nested(16, b"waymesh"),
    )


def _offsets(list_array: pa.ListArray) -> np.ndarray:
    return list_array.offsets.to_numpy() - list_array.offsets[0].as_py()


def _encode_primitive_block(rows: pa.RecordBatch) -> bytes:
    """Encode a PrimitiveBlock containing a string table (index 0 is reserved) and one group of nodes or ways."""
    tags = rows["tags"].flatten()
    tag_offsets = _offsets(rows["tags"])
    strings = pc.dictionary_encode(
        pa.concat_arrays([tags.field("key"), tags.field("value")])
    )
    keys, values = np.split(strings.indices.to_numpy().astype(np.int64) + 1, 2)
    if rows["section"][0].as_py() == NODES:
        block_offsets = np.array([0, len(rows)])
        keys_and_values = np.insert(
            np.column_stack([keys, values]).ravel(), 2 * tag_offsets[1:], 0
        )
        dense_nodes = pb.single(
            *(
                pb.packed_deltas(field, rows[name].to_numpy(), block_offsets)
                for field, name in ((1, "id"), (8, "lat"), (9, "lon"))
            ),
            pb.packed(10, keys_and_values, np.array([0, len(keys_and_values)])),
        )
        group = pb.nested(2, dense_nodes)
    else:
        ways = pb.encode_messages(
            pb.number(1, rows["id"].to_numpy()),
            pb.packed(2, keys, tag_offsets),
            pb.packed(3, values, tag_offsets),
            pb.packed_deltas(
                8, rows["refs"].flatten().to_numpy(), _offsets(rows["refs"])
            ),
        )
        group = pb.nested(3, ways)
    string_table = pb.single(
        pb.nested(1, b""), pb.nested(1, strings.dictionary.cast(pa.binary()))
    )
    return pb.single(pb.nested(1, string_table), pb.nested(2, pb.single(group)))


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split_offset, record in zip(*batch.to_pydict().values()):
            if record.startswith(b"\0"):
                continue  # Skip the header block, which precedes the first data block.
            size, start = pb.read_varint(record, 1)
            block = pb.fields(
                zlib.decompress(pb.fields(record[start : start + size])[3][0])
            )
            string_table = pa.array(pb.fields(block[1][0])[1], pa.string())
            group = pb.fields(block[2][0])
            columns = (
                _decode_dense_nodes(group[2][0], string_table)
                if group[2]
                else _ways(group[3], string_table)
            )
            yield pa.record_batch(
                {"run": np.full(len(columns["id"]), split_offset), **columns}
            )


def _tag_lists(
    string_table: pa.Array, keys: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    tags = pa.StructArray.from_arrays(
        [string_table.take(keys), string_table.take(values)], ["key", "value"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), tags)


def _decode_dense_nodes(message: bytes, string_table: pa.Array) -> dict:
    dense_nodes = pb.fields(message)
    ids, lat, lon = (pb.unpack_deltas(dense_nodes[field])[0] for field in (1, 8, 9))
    keys_and_values, _ = pb.unpack(dense_nodes[10])
    tag_ends = np.flatnonzero(keys_and_values == 0)
    string_ids = keys_and_values[keys_and_values != 0]
    return {
        "kind": pa.repeat("node", len(ids)),
        "id": ids,
        "lat": lat / _UNITS_PER_DEGREE,
        "lon": lon / _UNITS_PER_DEGREE,
        "refs": pa.nulls(len(ids), pa.list_(pa.int64())),
        "tags": _tag_lists(
            string_table,
            string_ids[0::2],
            string_ids[1::2],
            np.r_[0, (tag_ends - np.arange(len(tag_ends))) // 2],
        ),
    }


def _ways(messages: list[bytes], string_table: pa.Array) -> dict:
    ways = [pb.fields(message) for message in messages]
    ids, keys, values, refs = (
        [way[field][0] for way in ways] for field in (1, 2, 3, 8)
    )
    (keys, tag_offsets), (values, _), (refs, ref_offsets) = (
        pb.unpack(keys),
        pb.unpack(values),
        pb.unpack_deltas(refs),
    )
    return {
        "kind": pa.repeat("way", len(ids)),
        "id": np.array(ids, np.uint64).view(np.int64),
        "lat": pa.nulls(len(ids), pa.float64()),
        "lon": pa.nulls(len(ids), pa.float64()),
        "refs": pa.ListArray.from_arrays(ref_offsets.astype(np.int32), refs),
        "tags": _tag_lists(string_table, keys, values, tag_offsets),
    }
