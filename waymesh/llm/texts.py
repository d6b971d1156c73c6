"""Vectorised text processing with NumPy, in size-bounded batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymesh.functions.ragged import bounded_slices, sizes_to_offsets

SLICE_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(
    byte for byte in range(128) if chr(byte) not in ascii_letters + digits
)
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def to_valid_utf8(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


class Packed(NamedTuple):
    """Byte strings stored in one contiguous buffer, with their boundary offsets."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Packed":
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data = strings.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def array(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def ascii_lower(self) -> "Packed":
        return Packed(self.raw.lower(), self.offsets)

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_set`."""
        return np.frombuffer(
            self.raw.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    def count_per_string(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte `positions` that fall in each string. Positions must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))


class Words(NamedTuple):
    """The words of a batch of texts, flattened in order, with the word count of each text."""

    packed: Packed
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Packed, separators: bytes) -> "Words":
        in_word = ~texts.among(separators)
        continues_word = np.r_[False, in_word[:-1] & in_word[1:], False]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        packed = Packed(
            texts.raw.translate(None, separators), sizes_to_offsets(ends + 1 - starts)
        )
        return cls(packed, texts.count_per_string(starts))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the vocabulary."""
        encoded = self.packed.array().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.cast(
            pa.string()
        )


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Group consecutive `values` into lists of the given `sizes`."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


class _PickleByValue(NamedTuple):
    value: object

    def __reduce_ex__(self, protocol: int) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`. A larger text gets its own slice."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[part] for part in bounded_slices(sizes, max_bytes))


def map_texts(
    docs: DataFrame,
    kernel: Callable[..., Sequence],
    output_ddl: str,
    keep: Sequence[str] = ("doc_id",),
    also_reads: Sequence[str] = (),
) -> DataFrame:
    """Apply `kernel` to each slice of texts, returning the `keep` columns followed by the `output_ddl` columns.

    The kernel receives Arrow arrays of the texts and of the columns in `also_reads`. An output column replaces a
    `keep` column of the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    keep_schema = docs.select(
        *(name for name in keep if name.lower() not in output_schema.names)
    ).schema
    schema = StructType([*keep_schema, *output_schema])
    names = schema.names
    types = to_arrow_schema(output_schema).types
    n_inputs = 1 + len(also_reads)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            outputs = (
                pa.array(values, dtype)
                for values, dtype in zip(
                    kernel(*batch.columns[:n_inputs]), types, strict=True
                )
            )
            yield pa.record_batch([*batch.columns[n_inputs:], *outputs], names=names)

    extra_columns = (
        col(name).alias(f"column_{i}")
        for i, name in enumerate([*also_reads, *keep_schema.names])
    )
    return docs.select(to_valid_utf8().alias("text"), *extra_columns).mapInArrow(
        apply_kernel, schema
    )
