"""Find terms that meet a minimum document frequency per language, by iteratively pruning byte prefixes.

A term's document frequency cannot exceed that of its prefixes. Prefixes are therefore counted level by level, at 4,
16, 64, ... bytes, and only those that reach the threshold are extended. A prefix shorter than its level's length is a
complete term. A rare term of any length is pruned at its first rare prefix, so the rest of it is never shuffled.

Terms are runs of ASCII letters and non-ASCII characters, with ASCII letters lowercased.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, substring

from waymesh.functions.frames import union_all
from waymesh.functions.ragged import sizes_to_run_ids, run_starts
from waymesh.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    Packed,
    Words,
    slice_batches,
    to_valid_utf8,
)
from waymesh.sources.scratch import stage, stage_measured

_SEPARATORS = ASCII_NON_ALPHANUMERIC + b"0123456789"
_SLICE_BYTES = 2 << 20
_SLICES_PER_AGGREGATION = 5
_ROWS_PER_BATCH = 50_000
_COUNTS_SCHEMA = "level BIGINT, lang STRING, source STRING, term BINARY, documents BIGINT, count BIGINT"


def _prefix_length(level: int) -> int:
    return 4 ** (level + 1)


def find_frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return the `count` per `lang` and `source` of each `term` found in at least `min_documents` rows of the language.

    Each row also has the term's language-wide `documents` and `occurrences`, and `is_first_source` flags one row per
    term and language. The texts are read once. Counts are pre-aggregated within each task, so the most frequent term
    shuffles no more rows than any other term that appears in every task.
    """
    rows = docs.select(
        *(to_valid_utf8(name).alias(name) for name in ("text", "lang", "source"))
    )
    partial_counts = stage(rows.mapInArrow(_compute_partial_counts, _COUNTS_SCHEMA))
    complete_terms = []
    parents = None
    term_window = Window.partitionBy("term", "lang")
    for level in count():
        prefixes = partial_counts.where(col("level") == level)
        if parents is not None:
            children = prefixes.withColumn(
                "parent", substring("term", 1, _prefix_length(level - 1))
            )
            # Both sides are materialised, so AQE can split the skewed partition of a prefix shared by many terms.
            prefixes = children.join(parents, ["parent", "lang"], "left_semi")
        totals = (
            prefixes.repartition("term", "lang")
            .groupBy("term", "lang", "source")
            .agg(
                F.sum("count").alias("count"),
                F.sum(F.sum("documents")).over(term_window).alias("documents"),
                F.sum(F.sum("count")).over(term_window).alias("occurrences"),
                (F.min("source").over(term_window) == col("source")).alias(
                    "is_first_source"
                ),
            )
        )
        is_extendable = length("term") == _prefix_length(level)
        is_frequent = col("documents") >= min_documents
        frequent_prefixes, metrics = stage_measured(
            totals.where(is_frequent), unfinished=count_if(is_extendable)
        )
        complete_terms.append(frequent_prefixes.where(~is_extendable))
        if not metrics["unfinished"]:
            return union_all(*complete_terms)
        parents = stage(
            frequent_prefixes.where(is_extendable).selectExpr("term AS parent", "lang")
        )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate prefix counts. Documents never span slices, so distinct document counts can be summed exactly."""
    for slices in batched(
        slice_batches(batches, _SLICE_BYTES), _SLICES_PER_AGGREGATION
    ):
        by_level = defaultdict(list)
        for level, prefixes in (
            entry for texts in slices for entry in enumerate(_count_prefixes(texts))
        ):
            by_level[level].append(prefixes)
        for level, tables in by_level.items():
            grouped = pa.concat_tables(tables).group_by(
                ["lang", "source", "term"], use_threads=False
            )
            summed = grouped.aggregate(
                [("documents", "sum"), ("count", "sum")]
            ).rename_columns(tables[0].column_names)
            yield from summed.add_column(
                0, "level", pa.repeat(level, len(summed))
            ).to_batches(_ROWS_PER_BATCH)


def _count_prefixes(texts: pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield each prefix's distinct `documents` and `count` per level. Only complete terms are grouped by `source`."""
    words = Words.of(Packed.of(texts["text"]).ascii_lower(), _SEPARATORS)
    word_ids, terms = words.numbered()
    sort_order = pc.sort_indices(terms).to_numpy()
    terms = terms.take(sort_order).cast(pa.binary())
    ranks = np.argsort(sort_order)
    # Sorting by bytes keeps a document's terms with the same prefix adjacent at every level.
    doc_term_keys, counts = np.unique(
        sizes_to_run_ids(words.counts) << 32 | ranks[word_ids], return_counts=True
    )
    (doc_ids, term_ids), term_lengths = (
        np.divmod(doc_term_keys, 1 << 32),
        pc.binary_length(terms).to_numpy(),
    )

    lang, source = (
        texts[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in ("lang", "source")
    )
    first_of_lang, first_of_group = map(
        _first_occurrence_indices, (lang, lang << 32 | source)
    )
    for width in map(_prefix_length, count()):
        if not len(term_ids):
            return
        prefixes = pc.binary_slice(terms, 0, width).dictionary_encode()
        prefix_ids = prefixes.indices.to_numpy()[term_ids]
        is_complete = term_lengths[term_ids] < width
        starts = run_starts(doc_ids << 32 | prefix_ids)
        group_ids = np.where(
            is_complete, first_of_group[doc_ids], first_of_lang[doc_ids]
        )
        keys, inverse, doc_counts = np.unique(
            (group_ids << 32 | prefix_ids)[starts],
            return_inverse=True,
            return_counts=True,
        )
        group_rows = keys >> 32
        key_prefixes = prefixes.dictionary.take(keys & 0xFFFFFFFF)
        yield pa.table(
            {
                "lang": texts["lang"].take(group_rows),
                "source": texts["source"].take(
                    pa.array(
                        group_rows,
                        mask=pc.binary_length(key_prefixes).to_numpy() == width,
                    )
                ),
                "term": key_prefixes,
                "documents": doc_counts,
                "count": np.bincount(inverse, np.add.reduceat(counts, starts)).astype(
                    np.int64
                ),
            }
        )
        doc_ids = doc_ids[~is_complete]
        term_ids = term_ids[~is_complete]
        counts = counts[~is_complete]


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    return first_indices[inverse]
