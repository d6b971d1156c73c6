"""A positional inverted index stored as a Parquet table, with phrase search.

The corpus is divided into segments of a few megabytes, with one row per segment and term. Building the index therefore
needs no shuffle, and postings for frequent terms are distributed as evenly as the corpus. A segment's rows are
contiguous, so the task that reads a segment also searches it. Only segments that span file splits are shuffled.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymesh.functions.frames import union_all
from waymesh.functions.ragged import (
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from waymesh.functions.sql import ascii_lower, quoted
from waymesh.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    Packed,
    Words,
    broadcast,
    slice_batches,
    to_valid_utf8,
)
from waymesh.sources.scratch import stage, stage_measured

SEGMENT_BYTES = 4 << 20
PHRASE_BLOCK_BYTES = 256 << 20

# Sentinel term occupying one position before each document. Its row starts the segment and lists its documents.
_BOUNDARY_TERM = ""
# Sentinel term with no positions. Its row marks the end of the segment.
_CLOSING = " "
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CANDIDATE_BATCH_SIZE = 1 << 19
_SENTINEL_POSITION = 1 << 31
_LOCATION_KEYS = ["segment", "ordinal"]


def tokenize_for_index(column: str) -> Column:
    """Tokenize text as the index does: lower-case A-Z and split on non-alphanumeric ASCII characters."""
    return expr(f"regexp_extract_all({ascii_lower(column)}, {quoted(_WORD)}, 0)")


class PositionalIndex:
    """An index stored under `path`. A document is identified by its `segment` and its `ordinal` within it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.postings = spark.read.parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word of every row and write the index to a new directory."""

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, batch in enumerate(
                slice_batches(batches, segment_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                yield _build_segment_postings(segment, batch)

        texts = docs.select("doc_id", to_valid_utf8().alias("text"))
        documents_type = f"ARRAY<STRUCT<doc_id: {texts.dtypes[0][1]}, n_words: BIGINT>>"
        postings = texts.mapInArrow(
            build_postings,
            f"segment BIGINT, term STRING, gaps BINARY, documents {documents_type}",
        )
        postings.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the `segment`, `ordinal`, `doc_id` and `n_words` of every indexed row."""
        boundary_rows = self.postings.where(col("term") == _BOUNDARY_TERM)
        return boundary_rows.selectExpr(
            "segment", "posexplode(documents) AS (ordinal, listed)"
        ).select(*_LOCATION_KEYS, "listed.*")

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = PHRASE_BLOCK_BYTES
    ) -> DataFrame:
        """Find in-order matches of each phrase's `words`, allowing at most `slop` intervening words in total.

        Returns `segment`, `ordinal`, the phrase's `item_id`, the word offsets `start` and `end`, and `is_exact`.
        Overlapping or adjacent matches with the same `item_id` and `is_exact` may be merged. Phrases are broadcast
        in blocks of about `block_bytes`, and each block scans the index once. The default fits about two million
        ten-word phrases, which use a third of that size in worker memory.
        """
        phrases, metrics = stage_measured(
            phrases.select("item_id", "words").where("size(words) > 0").distinct(),
            size=expr(
                "coalesce(sum(octet_length(concat_ws('', words)) + 8 * size(words)), 1)"
            ),
        )
        n_blocks = math.ceil(metrics["size"] / block_bytes)
        block_id = pmod(xxhash64("item_id", "words"), n_blocks)
        return union_all(
            *(
                self._search_block(phrases.where(block_id == index), slop)
                for index in range(n_blocks)
            )
        )

    def _search_block(self, block: DataFrame, slop: int) -> DataFrame:
        phrases, vocabulary = _Phrases.of(block.toArrow())
        term_lookup = self.spark.createDataFrame(
            pa.table({"term": vocabulary, "number": np.arange(len(vocabulary))})
        )
        broadcast_phrases = broadcast(self.spark, phrases)

        def search_segment(postings: pa.Table) -> pa.Table:
            return _search_segment(postings, broadcast_phrases.value, slop)

        def search_complete_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for postings in _group_by_segment_and_split(batches):
                is_complete = (
                    postings["number"][0].as_py(),
                    postings["number"][-1].as_py(),
                ) == (0, 1)
                rows = (
                    search_segment(postings)
                    if is_complete
                    else postings.drop_columns("split")
                )
                yield from pa.concat_tables(
                    [arrow_schema.empty_table(), rows], promote_options="permissive"
                ).to_batches()

        all_postings = self.postings.select(
            "segment", "term", "gaps", col("_metadata.file_block_start").alias("split")
        )
        query_postings = all_postings.join(F.broadcast(term_lookup), "term").drop(
            "term"
        )
        match_schema = f"segment BIGINT, ordinal INT, item_id {block.dtypes[0][1]}, start BIGINT, end BIGINT, is_exact BOOLEAN"
        combined_schema = StructType.fromDDL(
            f"{match_schema}, number BIGINT, gaps BINARY"
        )
        arrow_schema = to_arrow_schema(combined_schema)
        results, metrics = stage_measured(
            query_postings.mapInArrow(search_complete_segments, combined_schema),
            left=count("number"),
        )
        matches = results.where("number IS NULL").drop("number", "gaps")
        if metrics["left"]:
            partial_segments = results.where("number IS NOT NULL").select(
                "segment", "number", "gaps"
            )
            matches = matches.union(
                stage(
                    partial_segments.groupBy("segment").applyInArrow(
                        search_segment, match_schema
                    )
                )
            )
        broadcast_phrases.unpersist()
        return matches


def _group_by_segment_and_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.Table]:
    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.union1d(
            *(run_starts(batch[name].to_numpy()) for name in ("segment", "split"))
        )
        return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))

    chunks = (chunk for batch in batches for chunk in split_batch(batch))
    for _, group in groupby(
        chunks, lambda chunk: (chunk["segment"][0], chunk["split"][0])
    ):
        yield pa.Table.from_batches(group)


def _build_segment_postings(segment: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build one row per term, with positions delta-encoded in `gaps` as little-endian 32-bit integers."""
    words = Words.of(Packed.of(docs["text"]).ascii_lower(), ASCII_NON_ALPHANUMERIC)
    term_ids, terms = words.numbered()
    doc_boundaries = sizes_to_offsets(words.counts + 1)[:-1]
    keys = np.sort(
        np.r_[
            doc_boundaries,
            (term_ids + 1) << 32 | concat_ranges(doc_boundaries + 1, words.counts),
        ]
    )
    term_starts = run_starts(keys >> 32)
    positions = keys.astype("<u4")
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[term_starts] = positions[term_starts]
    doc_metadata = pa.StructArray.from_arrays(
        [docs["doc_id"], pa.array(words.counts)], ["doc_id", "n_words"]
    )
    return pa.record_batch(
        {
            "segment": np.full(len(term_starts) + 1, segment),
            "term": pa.concat_arrays(
                [pa.array([_BOUNDARY_TERM]), terms, pa.array([_CLOSING])]
            ),
            "gaps": Packed(gaps.tobytes(), 4 * np.r_[term_starts, len(keys), len(keys)])
            .array()
            .cast(pa.binary()),
            "documents": pa.ListArray.from_arrays(
                np.r_[0, np.full(len(term_starts) + 1, len(doc_metadata))], doc_metadata
            ),
        }
    )


class _Phrases(NamedTuple):
    """Phrases encoded as rows of term ids padded with -1, with each phrase's index into `item_ids`."""

    terms: np.ndarray
    item: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> tuple["_Phrases", pa.Array]:
        """Return the encoded phrases and their vocabulary. The boundary term has id 0 and the closing term id 1."""
        words = table["words"].combine_chunks()
        lengths = words.value_lengths().to_numpy()
        sentinels = pa.array([_BOUNDARY_TERM, _CLOSING])
        encoded = pa.concat_arrays(
            [sentinels, words.flatten().cast(pa.string())]
        ).dictionary_encode()
        terms = np.full((len(lengths), lengths.max(initial=1)), -1, np.int32)
        terms[np.arange(terms.shape[1]) < lengths[:, None]] = (
            encoded.indices.to_numpy()[len(sentinels) :]
        )
        items = (
            table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        return (
            cls(terms, items.indices.to_numpy().astype(np.int64), items.dictionary),
            encoded.dictionary,
        )

    def made_of(self, term_ids: np.ndarray) -> "_Phrases":
        """Return the phrases whose terms are all in `term_ids`."""
        is_present = np.zeros(term_ids.max() + 3, bool)
        is_present[term_ids] = is_present[-1] = True
        rows = np.arange(len(self.terms))
        for column in self.terms.T:
            rows = rows[is_present[np.minimum(column[rows], len(is_present) - 2)]]
        return self._replace(
            terms=self.terms[rows].astype(np.int64), item=self.item[rows]
        )


class _Lists(NamedTuple):
    """A segment's posting lists as one sorted array of keys: term id in the high 32 bits, position in the low 32."""

    keys: np.ndarray

    @classmethod
    def of(cls, postings: pa.Table) -> "_Lists":
        postings = postings.sort_by("number")
        gaps = Packed.of(postings["gaps"].combine_chunks())
        prefix_sums = sizes_to_offsets(np.frombuffer(gaps.raw, "<u4"))
        offsets = gaps.offsets // 4
        shift = (postings["number"].to_numpy() << 32) - prefix_sums[offsets[:-1]]
        return cls(
            np.r_[
                prefix_sums[1:] + np.repeat(shift, np.diff(offsets)),
                np.iinfo(np.int64).max,
            ]
        )

    def next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position."""
        next_keys = self.keys[np.searchsorted(self.keys, (terms << 32) + positions)]
        return np.minimum(next_keys - (terms << 32), _SENTINEL_POSITION)


def _find_phrase_occurrences(
    posting_lists: _Lists, terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (phrase, start, end) batches. Candidates come from the rarest term, then are filtered in rarity order."""
    term_starts = np.searchsorted(
        posting_lists.keys, np.arange(terms.max(initial=0) + 2) << 32
    )
    frequency = np.where(terms < 0, _SENTINEL_POSITION, np.diff(term_starts)[terms])
    rarity_order = np.argsort(frequency, axis=1)
    candidate_counts = frequency.min(axis=1)
    for batch_slice in bounded_slices(
        candidate_counts * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        rows = np.arange(batch_slice.start, batch_slice.stop)
        phrase_ids = np.repeat(rows, candidate_counts[batch_slice])
        anchors = (
            posting_lists.keys[
                concat_ranges(
                    term_starts[terms[rows, rarity_order[batch_slice, 0]]],
                    candidate_counts[batch_slice],
                )
            ]
            & 0xFFFFFFFF
        )
        start = (
            (anchors - rarity_order[phrase_ids, 0])[:, None] - np.arange(slop + 1)
        ).ravel()
        phrase_ids = np.repeat(phrase_ids, slop + 1)[start > 0]
        start = start[start > 0]
        for rank in range(1, terms.shape[1]):
            offset = rarity_order[phrase_ids, rank]
            term = terms[phrase_ids, offset]
            expected_position = start + offset
            is_match = (term < 0) | (
                posting_lists.next_position(term, expected_position)
                <= expected_position + slop
            )
            phrase_ids = phrase_ids[is_match]
            start = start[is_match]
        end = np.where(
            posting_lists.next_position(terms[phrase_ids, 0], start) == start,
            start,
            _SENTINEL_POSITION,
        )
        for term in terms[phrase_ids].T:
            end = np.where(term < 0, end, posting_lists.next_position(term, end) + 1)
        is_match = (end - start <= (terms[phrase_ids] >= 0).sum(axis=1) + slop) & (
            end <= posting_lists.next_position(0, start)
        )
        yield phrase_ids[is_match], start[is_match], end[is_match]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = starts > np.r_[0, ends[:-1]]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _search_segment(postings: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    phrases = phrases.made_of(postings["number"].to_numpy())
    posting_lists = _Lists.of(postings)
    lengths = (phrases.terms >= 0).sum(axis=1)
    starts = ends = np.zeros(0, np.int64)
    for phrase_ids, start, end in _find_phrase_occurrences(
        posting_lists, phrases.terms, slop
    ):
        group_key = (
            2 * phrases.item[phrase_ids] + (end - start == lengths[phrase_ids])
        ) << 32
        starts, ends = _merged(
            np.r_[starts, group_key + start], np.r_[ends, group_key + end]
        )
    group_key, start = np.divmod(starts, 1 << 32)
    ordinal = np.searchsorted(posting_lists.keys, start) - 1
    offset = start - posting_lists.keys[ordinal] - 1
    return pa.table(
        {
            "segment": np.full(len(start), postings["segment"][0].as_py()),
            "ordinal": ordinal.astype(np.int32),
            "item_id": phrases.item_ids.take(group_key // 2),
            "start": offset,
            "end": offset + ends - starts,
            "is_exact": group_key % 2 == 1,
        }
    )
