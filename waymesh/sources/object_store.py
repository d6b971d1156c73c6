"""Concatenate part files into one object with a multipart upload, without routing data through the driver.

Byte ranges large enough to be an upload part are copied server-side. Smaller adjacent ranges, such as a document
header, are downloaded and uploaded together by an executor. The object becomes visible only when the upload completes.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from importlib.util import find_spec
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession

from waymesh.sources.files import FileInfo

_UPLOAD_PLAN_SCHEMA = "target STRING, upload STRING, number INT, ranges ARRAY<STRUCT<path: STRING, start: BIGINT, size: BIGINT>>"


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible store. `connect` creates a boto3-style client on driver or executor. Limits default to S3's."""

    connect: Callable[[], Any]
    least_part_bytes: int = 5 << 20
    most_part_bytes: int = 5 << 30
    most_parts: int = 10_000


class ByteRange(NamedTuple):
    path: str
    start: int
    size: int


def _default_client() -> Any:
    import boto3

    return boto3.client("s3")


_stores = (
    dict.fromkeys(("s3", "s3a", "s3n"), ObjectStore(_default_client))
    if find_spec("boto3")
    else {}
)


def register_object_store(scheme: str, store: ObjectStore | None) -> None:
    """Register the object store for a URI scheme. The S3 schemes are registered by default if boto3 is installed."""
    _stores[scheme] = store


def get_object_store(qualified_path: str) -> ObjectStore | None:
    return _stores.get(qualified_path.partition(":")[0])


def plan_parts(files: Sequence[FileInfo], store: ObjectStore) -> list[list[ByteRange]]:
    """Split `files`, in order, into the byte ranges of each upload part. Single-range parts can be copied server-side.

    Multi-range parts are buffered in executor memory, so they use the minimum size that the store's limits allow.
    """
    min_part_bytes = max(
        store.least_part_bytes,
        math.ceil(sum(file.size for file in files) / store.most_parts),
    )
    if min_part_bytes > store.most_part_bytes:
        raise ValueError(
            "the file is larger than any object that the store can hold; write it as parts"
        )
    parts, bytes_needed = [], 0
    for path, size in files:
        start = 0
        while start < size:
            if not bytes_needed:
                parts.append([])
            range_size = min(size - start, bytes_needed or store.most_part_bytes)
            parts[-1].append(ByteRange(path, start, range_size))
            start = start + range_size
            bytes_needed = max((bytes_needed or min_part_bytes) - range_size, 0)
    return parts or [[]]


def concat_objects(
    spark: SparkSession,
    store: ObjectStore,
    files_by_target: Mapping[str, Sequence[FileInfo]],
) -> None:
    """Overwrite each fully qualified target path with its concatenated files. Abort incomplete uploads on failure."""
    client, upload_ids = store.connect(), {}
    try:
        plan_rows = []
        for target, files in files_by_target.items():
            upload_ids[target] = client.create_multipart_upload(
                **_parse_s3_path(target)
            )["UploadId"]
            plan_rows += [
                (target, upload_ids[target], *part)
                for part in enumerate(plan_parts(files, store), 1)
            ]
        plan_df = spark.createDataFrame(plan_rows, _UPLOAD_PLAN_SCHEMA)
        uploaded_df = plan_df.mapInArrow(
            partial(_upload_parts, store),
            "target STRING, PartNumber BIGINT, ETag STRING",
        )
        parts_by_target = {target: [] for target in files_by_target}
        for uploaded_part in uploaded_df.toArrow().sort_by("PartNumber").to_pylist():
            parts_by_target[uploaded_part.pop("target")].append(uploaded_part)
        for target, parts in parts_by_target.items():
            upload = _parse_s3_path(target) | {"UploadId": upload_ids[target]}
            client.complete_multipart_upload(**upload, MultipartUpload={"Parts": parts})
            del upload_ids[target]
    finally:
        for target, upload in upload_ids.items():
            client.abort_multipart_upload(**_parse_s3_path(target), UploadId=upload)


def _parse_s3_path(path: str) -> dict[str, str]:
    bucket, _, key = path.partition("://")[2].partition("/")
    return {"Bucket": bucket, "Key": key}


def _upload_parts(
    store: ObjectStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Upload parts and yield their ETags. Task retries are idempotent: they resend the same bytes and part number."""
    client = store.connect()
    for batch in batches:
        for target, upload_id, part_number, ranges in (
            row.values() for row in batch.to_pylist()
        ):
            part_args = _parse_s3_path(target) | {
                "UploadId": upload_id,
                "PartNumber": part_number,
            }
            sources = [
                (_parse_s3_path(path), f"bytes={start}-{start + size - 1}")
                for path, start, size in map(dict.values, ranges)
            ]
            if len(ranges) == 1 and ranges[0]["size"] > store.least_part_bytes:
                ((source, byte_range),) = sources
                response = client.upload_part_copy(
                    **part_args, CopySource=source, CopySourceRange=byte_range
                )["CopyPartResult"]
            else:
                body = b"".join(
                    client.get_object(**source, Range=byte_range)["Body"].read()
                    for source, byte_range in sources
                )
                response = client.upload_part(**part_args, Body=body)
            yield pa.record_batch(
                {
                    "target": [target],
                    "PartNumber": [part_number],
                    "ETag": [response["ETag"]],
                }
            )
