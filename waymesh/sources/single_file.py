"""Write a sorted DataFrame to a single file in parallel.

Tasks write their range partitions as part files in a work folder next to the target. The parts are concatenated
in order, and only the complete file is moved to the target path.
"""

import re
import shutil
import zlib
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from waymesh.sources.files import FileInfo, Files, WorkFolder
from waymesh.sources.object_store import concat_objects, get_object_store

DIRECT_COPY_BYTES = "spark.waymesh.directCopyBytes"
SERIAL_COPY = "spark.waymesh.serialCopy"
_LOCAL_SCHEME = "file:"


class ParallelConcatUnsupported(RuntimeError):
    """Raised when the target file system can only concatenate part files with a serial, single-process copy."""


def require_concat_support(spark: SparkSession, path: str) -> None:
    """Fail fast if writing `path` would need a serial copy through the driver and `SERIAL_COPY` is not enabled."""
    fs = Files(spark)
    allow_serial = spark.conf.get(SERIAL_COPY, "false").lower() == "true"
    uri = fs.qualified(path)
    if not (
        allow_serial
        or uri.startswith(_LOCAL_SCHEME)
        or get_object_store(uri)
        or fs.can_splice(path)
    ):
        hint = f"register its object store, write parts, or set {SERIAL_COPY} to true"
        raise ParallelConcatUnsupported(f"{path} cannot be joined in parallel: {hint}")


def write_single_file(lines_df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Overwrite `path` with the single string column of the sorted `lines_df`, ending each line with `line_sep`."""
    spark = lines_df.sparkSession
    require_concat_support(spark, path)
    folder, _, filename = path.rpartition("/")
    with WorkFolder(
        spark, folder if "/" in path else ".", f"{filename}.unfinished"
    ) as work_dir:
        lines_df.write.text(work_dir.path, compression="none", lineSep=line_sep)
        _publish(spark, work_dir, {path: work_dir.path})


def write_file_per_key(
    lines_df: DataFrame, key_col: str, folder: str, name_format: str
) -> list[str]:
    """Write one file per integer `key_col` value and return the paths. `lines_df` must be sorted by `key_col` first."""
    spark = lines_df.sparkSession
    require_concat_support(spark, folder)
    with WorkFolder(spark, folder, "unfinished") as work_dir:
        lines_df.write.partitionBy(key_col).text(work_dir.path, compression="none")
        part_folders = {
            f"{folder}/{name_format.format(child.name.removeprefix(f'{key_col}='))}": child.path
            for child in work_dir.children(work_dir.path)
            if child.name.startswith(f"{key_col}=")
        }
        _publish(spark, work_dir, part_folders)
    return list(part_folders)


def _parts_in_order(work_dir: WorkFolder, folder: str) -> list[FileInfo]:
    """List part files by task number, then file counter. Lexicographic order is wrong beyond 99,999 tasks."""
    matches = (
        (re.fullmatch(r"part-(\d+)-.*[-.]c(\d+)\.txt", file.name), file)
        for file in work_dir.children(folder)
    )
    return [
        part
        for _, part in sorted(
            ((int(match[1]), int(match[2])), file) for match, file in matches if match
        )
    ]


def _publish(
    spark: SparkSession, work_dir: WorkFolder, part_folders: dict[str, str]
) -> None:
    """Concatenate and publish each target's part files using the cheapest method its file system supports.

    On a shared mount, executors copy parts to their offsets in parallel. HDFS concatenates blocks, and object stores
    use a multipart upload. Other file systems need an opt-in serial copy, also used for small outputs on a mount.
    """
    parts_by_target = {
        target: _parts_in_order(work_dir, folder)
        for target, folder in part_folders.items()
    }
    if store := get_object_store(work_dir.path):
        concat_objects(
            spark,
            store,
            {
                work_dir.qualified(target): parts
                for target, parts in parts_by_target.items()
            },
        )
        return
    total_bytes = sum(part.size for parts in parts_by_target.values() for part in parts)
    is_large = total_bytes > int(spark.conf.get(DIRECT_COPY_BYTES, str(64 << 20)))
    staged_paths, copy_specs = {}, []
    for target, parts in parts_by_target.items():
        first_path, *remaining_paths = paths = [part.path for part in parts]
        staged_paths[target] = merged_path = f"{part_folders[target]}/joined"
        if not remaining_paths:
            staged_paths[target] = first_path
        elif is_large and merged_path.startswith(_LOCAL_SCHEME):
            work_dir.write_text(merged_path, "")
            offsets = accumulate((part.size for part in parts), initial=0)
            copy_specs += [
                {"part": src, "joined": merged_path, "offset": pos}
                for src, pos in zip(paths, offsets)
            ]
        elif work_dir.can_splice(first_path):
            work_dir.splice(first_path, remaining_paths)
            staged_paths[target] = first_path
        else:
            work_dir.stream_together(paths, merged_path)
    if copy_specs:
        copy_specs_df = spark.createDataFrame(pa.Table.from_pylist(copy_specs))
        for step in (_write_parts_at_offsets, _add_checksums):
            copy_specs_df.mapInArrow(step, "part STRING").write.format("noop").mode(
                "append"
            ).save()
    for target, path in staged_paths.items():
        work_dir.publish(path, work_dir.qualified(target))


def _write_parts_at_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Copy each part to its offset in the merged file. Writes are idempotent, so task retries are safe."""
    for batch in batches:
        for spec in batch.to_pylist():
            with open(spec["part"].removeprefix(_LOCAL_SCHEME), "rb") as part_file:
                with open(
                    spec["joined"].removeprefix(_LOCAL_SCHEME), "r+b"
                ) as merged_file:
                    merged_file.seek(spec["offset"])
                    shutil.copyfileobj(part_file, merged_file, 1 << 20)
        yield batch.select(["part"])


def _add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Populate the merged file's Hadoop `.crc` sidecar. Each task checksums the chunks that start in its parts.

    The sidecar is published with the data. Otherwise readers would verify the new file against stale checksums.
    """
    for batch in batches:
        for spec in batch.to_pylist():
            part_path, merged_path = (
                Path(spec[name].removeprefix(_LOCAL_SCHEME))
                for name in ("part", "joined")
            )
            if (crc_path := merged_path.with_name(f".{merged_path.name}.crc")).exists():
                with merged_path.open("rb", 1 << 20) as merged_file, crc_path.open(
                    "r+b"
                ) as crc_file:
                    header = crc_file.read(8)
                    chunk_size = int.from_bytes(header[4:])
                    start = merged_file.seek(
                        spec["offset"] + -spec["offset"] % chunk_size
                    )
                    crc_file.seek(len(header) + start // chunk_size * 4)
                    for _ in range(
                        start, spec["offset"] + part_path.stat().st_size, chunk_size
                    ):
                        crc_file.write(
                            zlib.crc32(merged_file.read(chunk_size)).to_bytes(4)
                        )
        yield batch.select(["part"])
