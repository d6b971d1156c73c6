"""Grammar-compressed storage for a tokenised corpus, with random access to any token range.

The directory contains two Parquet tables. `shards` has one row per roughly one million tokens, holding the shard's
documents and its grammar's rules, expansion lengths and sequence. Each task writes one `run` of consecutive shards.
`manifest` is written last and records the token offset at which each run starts in the corpus.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, xxhash64

from waymesh.functions.ragged import bounded_slices, sizes_to_offsets
from waymesh.llm.byte_bpe import ByteBpe
from waymesh.llm.chunks import TOKEN_ID_DTYPE
from waymesh.llm.grammar import Grammar, compress
from waymesh.llm.texts import Packed, broadcast, slice_batches, to_valid_utf8
from waymesh.operators.skew import hot_keys
from waymesh.sources.scratch import stage

_ENCODED_BYTES = 7 << 20
_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = (
    "run INT, in_run BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, doc_lengths ARRAY<BIGINT>, terminals BIGINT, "
    + ", ".join(f"`{name}` BINARY" for name in _GRAMMAR_ARRAYS)
)
_MANIFEST_SCHEMA = pa.schema(
    {"run": pa.int32(), "run_start": pa.int64(), "run_ids": pa.int64()}
)
# Shard rows are large, so Parquet must check the size after every row. Readers hold a whole row group in memory.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Split 32-bit integers into byte planes, least significant first, so that unused high bytes compress well."""
    return (
        values.astype(TOKEN_ID_DTYPE)
        .view(np.uint8)
        .reshape(-1, TOKEN_ID_DTYPE.itemsize)
        .T.copy()
        .tobytes()
    )


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.column_stack(
            np.frombuffer(planes, np.uint8).reshape(TOKEN_ID_DTYPE.itemsize, -1)
        )
        .view(TOKEN_ID_DTYPE)
        .ravel()
    )


def _serialise_shard(
    run: int,
    offset_in_run: int,
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    grammar: Grammar,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "run": pa.array([run], pa.int32()),
            "in_run": [offset_in_run],
            "n_ids": [doc_lengths.sum()],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "doc_lengths": [doc_lengths],
            "terminals": [grammar.terminals],
            **{
                name: [_to_byte_planes(getattr(grammar, name))]
                for name in _GRAMMAR_ARRAYS
            },
        }
    )


def _deserialise_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for i in range(len(batch)):
            (shard,) = batch.slice(i, 1).to_pylist()
            yield shard, Grammar(
                shard["terminals"],
                *(_from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAYS),
            )


class TokenFiles:
    """A tokenised corpus stored under `path`. Token ids are returned as binary little-endian 32-bit integers."""

    def __init__(self, spark: SparkSession, path: str):
        runs = spark.read.parquet(f"{path}/manifest")
        shards = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{path}/shards")
            .join(F.broadcast(runs), "run")
        )
        self.shards = shards.withColumn("start", expr("run_start + in_run"))
        self._runs = runs

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        eos_id: int,
        tokens_per_shard: int = 1 << 20,
    ) -> "TokenFiles":
        """Tokenise each text, append `eos_id`, and write the token ids to a new directory in ascending `doc_id` order.

        A null or empty text encodes to just `eos_id`. Every row is written, with null ids first and ties on id broken
        deterministically by text. Other columns are ignored, and empty input gives an empty corpus. A text is never
        split across shards, so a worker needs memory of tens of times the size of its longest text.
        """
        spark = docs.sparkSession
        tokenizer = broadcast(spark, ByteBpe(tokenizer_path))

        def encode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            run = TaskContext.get().partitionId()
            offset_in_run = 0
            for batch in slice_batches(batches, _ENCODED_BYTES):
                ids, offsets = tokenizer.value.encode(batch["text"])
                lengths = np.diff(offsets) + 1
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = sizes_to_offsets(lengths)
                for part in bounded_slices(lengths, tokens_per_shard):
                    tokens = ids[offsets[part.start] : offsets[part.stop]]
                    yield _serialise_shard(
                        run,
                        offset_in_run,
                        batch["doc_id"][part],
                        lengths[part],
                        compress(tokens),
                    )
                    offset_in_run += len(tokens)

        shards = _range_partition_by_id(docs).mapInArrow(encode_shards, _SHARD_SCHEMA)
        shards.write.options(**_WRITE_OPTIONS).parquet(f"{path}/shards")
        sizes = sorted(
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{path}/shards")
            .groupBy("run")
            .sum("n_ids")
            .collect()
        )
        starts = accumulate((size for _, size in sizes), initial=0)
        runs = [
            {"run": run, "run_start": start, "run_ids": size}
            for (run, size), start in zip(sizes, starts)
        ]
        spark.createDataFrame(pa.Table.from_pylist(runs, _MANIFEST_SCHEMA)).coalesce(
            1
        ).write.parquet(f"{path}/manifest")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the corpus, `n_tokens` and token `ids`."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialise_shards(batches):
                offsets = sizes_to_offsets(shard["doc_lengths"])
                ids = Packed(
                    grammar.expand().astype(TOKEN_ID_DTYPE, copy=False).tobytes(),
                    TOKEN_ID_DTYPE.itemsize * offsets,
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids.array().cast(pa.binary()),
                    }
                )

        return self.shards.mapInArrow(
            decode, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        )

    def id_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at corpus offsets `[start, stop)` as one row of `start` and `ids` per overlapping shard."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialise_shards(batches):
                overlap_start = max(start, shard["start"])
                ids = grammar.expand(
                    overlap_start - shard["start"], stop - shard["start"]
                )
                yield pa.record_batch(
                    {
                        "start": [overlap_start],
                        "ids": [ids.astype(TOKEN_ID_DTYPE).tobytes()],
                    }
                )

        runs = self._runs.where(
            f"run_start < {stop} AND run_start + run_ids > {start}"
        ).collect()
        overlapping = self.shards.where(col("run").isin([row.run for row in runs]))
        overlapping = overlapping.where(
            f"greatest(start, {start}) < least(start + n_ids, {stop})"
        )
        return overlapping.mapInArrow(decode, "start BIGINT, ids BINARY")


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by `doc_id`. Duplicate rows are interchangeable, so a hot key may span partitions."""
    rows = docs.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    if not hot_keys(rows.selectExpr("xxhash64(doc_id) AS id"), "id"):
        return rows.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", xxhash64("text")
        )
    keyed = stage(
        rows.withColumns(
            {"digest": xxhash64("text"), "serial": monotonically_increasing_id()}
        )
    )
    sort_keys = ["doc_id", "digest", "serial"]
    return (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*rows.columns)
    )
