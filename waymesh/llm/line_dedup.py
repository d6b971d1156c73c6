"""Line-level deduplication to remove boilerplate, such as menus and footers, across a corpus.

Each line is shuffled as a 128-bit hash with its document and position. Occurrences are range-partitioned and sorted by
all three, so a line's first occurrence sorts first within its hash and a hot line is spread over many partitions. The
result is one run-length encoded keep bitmap per document, computed without shuffling any text.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from waymesh.functions.frames import union_all
from waymesh.functions.ragged import sizes_to_run_ids
from waymesh.functions.sql import ascii_lower, let, quoted
from waymesh.llm.texts import WHITESPACE, to_list_array, map_texts, to_valid_utf8
from waymesh.operators.skew import hot_keys, salted_join
from waymesh.sources.scratch import stage

_HASH_COLUMNS = ["high", "low"]
_DOCUMENT_KEYS = ["doc_id", "doc_key"]
_SORT_COLUMNS = [*_HASH_COLUMNS, *_DOCUMENT_KEYS, "position"]
_LINE_HASHES_SCHEMA = (
    "n_lines BIGINT, lines ARRAY<STRUCT<high: BIGINT, low: BIGINT, position: INT>>"
)
_DECODE_BITMAP_SQL = (
    "flatten(transform(keep_runs, (lines, turn) -> array_repeat(turn % 2 = 0, lines)))"
)


def _doc_key() -> Column:
    """Return a content hash that distinguishes texts with the same id or a null id."""
    return xxhash64(col("doc_id").isNull(), to_valid_utf8()).alias("doc_key")


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    min_length: int = 1,
    previous_counts: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, the text's `doc_key`, `n_lines`, `n_dropped` and the `keep_runs` bitmap for each row.

    Texts are split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and A-Z lower-cased.
    Lines are dropped if their key has at least `min_length` code points and occurs in at least `min_documents`
    documents. With `keep_first`, the first occurrence by id and position is kept. The bitmap stores alternating run
    lengths of kept and dropped lines, starting and ending with a kept run.

    Pass the `count_documents_per_line` output of earlier loads as `previous_counts` to deduplicate incrementally, as
    if those documents preceded `docs`. Their texts are not needed, and their bitmaps are not updated.

    A null or empty text counts as one empty line. Rows with the same id and text count as one document, and each gets
    its bitmap. Null ids sort first, and ties on id are broken by `doc_key`. Other columns are ignored, and empty input
    gives empty output. A worker needs about 10 times the size of its longest text, plus 200 bytes per line of it.
    """
    hashed = stage(_compute_line_hashes(docs, min_length))
    occurrences = hashed.select(*_DOCUMENT_KEYS, inline("lines"))
    if previous_counts is not None:
        occurrences = union_all(
            occurrences,
            _build_history_placeholders(previous_counts, occurrences, min_documents),
        )
    sorted_occurrences = occurrences.repartitionByRange(
        *_SORT_COLUMNS
    ).sortWithinPartitions(*_SORT_COLUMNS)
    scan_schema = occurrences.withColumn("is_open", lit(True)).schema
    candidates = stage(
        sorted_occurrences.mapInArrow(
            partial(_scan_sorted_occurrences, min_documents, keep_first), scan_schema
        )
    )
    dropped = candidates.where("NOT is_open").unionByName(
        _resolve_boundary_occurrences(
            candidates.where("is_open"), min_documents, keep_first
        )
    )
    dropped_positions = dropped.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set("position")).alias("dropped")
    )

    # A dropped run starts at a dropped line that follows a kept one, and ends after one that precedes a kept one.
    run_boundaries_sql = """flatten(transform(dropped, (line, at) -> array_compact(array(
        if(get(dropped, at - 1) <=> line - 1, NULL, line), if(get(dropped, at + 1) <=> line + 1, NULL, line + 1)))))"""
    run_lengths_sql = (
        "transform(ends, (stop, at) -> stop - coalesce(get(ends, at - 1), 0))"
    )
    return _join_by_document(hashed.drop("lines"), dropped_positions).selectExpr(
        *_DOCUMENT_KEYS,
        "n_lines",
        "bigint(zeroifnull(array_size(dropped))) AS n_dropped",
        f"{let('ends', f'array_append(coalesce({run_boundaries_sql}, array()), int(n_lines))', run_lengths_sql)} AS keep_runs",
    )


def count_documents_per_line(
    docs: DataFrame, previous_counts: DataFrame | None = None, min_length: int = 1
) -> DataFrame:
    """Count the `documents` containing each line hash (`high`, `low`), adding `previous_counts`, for the next load.

    See `build_keep_bitmaps` for dedup keys, edge cases, other columns and memory use. A reloaded document counts again.
    """
    document_lines = (
        _compute_line_hashes(docs, min_length)
        .select(*_DOCUMENT_KEYS, inline("lines"))
        .drop("position")
        .distinct()
    )
    counts = document_lines.select(*_HASH_COLUMNS, lit(1).alias("documents"))
    if previous_counts is not None:
        counts = counts.union(previous_counts.select(counts.columns))
    return counts.groupBy(*_HASH_COLUMNS).agg(F.sum("documents").alias("documents"))


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Filter each row's lines by its bitmap, returning the `keep` columns, `n_lines`, `n_dropped` and `text`.

    Texts added or changed since the bitmaps were built keep all their lines. Output columns replace `keep` columns
    of the same name.
    """
    passthrough_columns = [
        name for name in keep if name.lower() not in ("n_lines", "n_dropped", "text")
    ]
    keyed_docs = docs.select(
        "doc_id",
        _doc_key(),
        to_valid_utf8().alias("text"),
        struct(*passthrough_columns).alias("kept"),
    )
    filtered_text_sql = let(
        "bits",
        _DECODE_BITMAP_SQL,
        r"array_join(filter(split(text, '\n'), (line, at) -> bits[at]), '\n')",
    )
    return _join_by_document(keyed_docs, _changes(bitmaps)).selectExpr(
        "kept.*",
        r"1L + octet_length(text) - octet_length(replace(text, '\n')) AS n_lines",
        "zeroifnull(n_dropped) AS n_dropped",
        f"if(keep_runs IS NULL, text, {filtered_text_sql}) AS text",
    )


def summarise_dropped_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Preview what the bitmaps remove: each dedup `key`, with the `n_lines` dropped and the `n_rows` affected.

    Duplicate rows are counted separately. Null, changed and new texts have no dropped lines, and other columns are
    ignored. Counts are partially aggregated, so a hot line is shuffled only once per task.
    """
    joined = _join_by_document(
        docs.select("doc_id", _doc_key(), to_valid_utf8().alias("text")),
        _changes(bitmaps),
    )
    key_sql = ascii_lower(f"btrim(line, {quoted(WHITESPACE.decode())})")
    dropped_lines_sql = let(
        "bits",
        _DECODE_BITMAP_SQL,
        r"filter(split(text, '\n'), (line, at) -> NOT bits[at])",
    )
    flag_first_sql = "transform(keys, (key, at) -> named_struct('key', key, 'is_first', NOT key <=> get(keys, at - 1)))"
    dropped_keys_sql = let(
        "keys",
        f"sort_array(transform({dropped_lines_sql}, line -> {key_sql}))",
        flag_first_sql,
    )
    dropped_keys = joined.where("keep_runs IS NOT NULL").selectExpr(
        f"inline({dropped_keys_sql})"
    )
    return dropped_keys.groupBy("key").agg(
        count("*").alias("n_lines"), count_if("is_first").alias("n_rows")
    )


def _compute_line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    return map_texts(
        docs.select("doc_id", "text", _doc_key()),
        partial(_hash_lines, min_length),
        _LINE_HASHES_SCHEMA,
        _DOCUMENT_KEYS,
    )


def _build_history_placeholders(
    previous_counts: DataFrame, occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Build placeholders that sort before real occurrences, one per earlier document up to the dedup threshold."""
    matched_counts = previous_counts.join(
        occurrences.select(*_HASH_COLUMNS).distinct(), _HASH_COLUMNS, "left_semi"
    )
    counts = stage(
        matched_counts.groupBy(*_HASH_COLUMNS).agg(
            F.sum("documents").alias("documents")
        )
    )
    placeholders = counts.selectExpr(
        *_HASH_COLUMNS,
        f"explode(sequence(1, least(documents, {max(min_documents, 1)}))) AS number",
    )
    return placeholders.select(
        *_HASH_COLUMNS,
        (lit(-(2**63)) + col("number")).alias("doc_key"),
        lit(0).alias("position"),
    )


def _changes(bitmaps: DataFrame) -> DataFrame:
    return stage(
        bitmaps.where("n_dropped > 0")
        .select(*_DOCUMENT_KEYS, "n_dropped", "keep_runs")
        .distinct()
    )


def _join_by_document(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on the document keys, matching null ids and salting hot ids to avoid skew."""
    join_key = coalesce(col("doc_id").cast("string"), lit(""))
    df = df.withColumn("name", join_key)
    lookup = lookup.withColumn("name", join_key).drop("doc_id")
    return salted_join(df, lookup, ["name", "doc_key"], hot_keys(df, "name"), "left")


def _hash_lines(min_length: int, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim(lines.values, WHITESPACE.decode())
    n_lines = lines.value_lengths().to_numpy()
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    encoded_keys = keys.take(eligible_indices).cast(pa.binary()).dictionary_encode()
    digests = b"".join(
        map(xxh3_128_digest, encoded_keys.dictionary.to_numpy(zero_copy_only=False))
    )
    high, low = (
        np.frombuffer(digests, "<i8").reshape(-1, 2)[encoded_keys.indices.to_numpy()].T
    )
    text_ids = sizes_to_run_ids(n_lines)[eligible_indices]
    position = (eligible_indices - lines.offsets.to_numpy()[text_ids]).astype(np.int32)
    occurrences = pa.StructArray.from_arrays(
        [high, low, position], [*_HASH_COLUMNS, "position"]
    )
    return n_lines, to_list_array(
        occurrences, np.bincount(text_ids, minlength=len(texts))
    )


def _differs_from_previous(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    encoded_columns = (
        batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        for name in columns
    )
    return np.any(
        [np.diff(codes, prepend=-1) != 0 for codes in encoded_columns], axis=0
    )


def _scan_sorted_occurrences(
    min_documents: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted occurrences and yield those to drop, plus unresolved ones flagged `is_open`.

    The first and last hash of a batch may continue in another batch or partition. Their first `min_documents`
    documents are left unresolved, which is enough to decide them later; any further ones are always dropped.
    """
    for batch in filter(len, batches):
        is_first = _differs_from_previous(batch, _HASH_COLUMNS)
        is_new_document = is_first | _differs_from_previous(batch, _DOCUMENT_KEYS)
        group_ids = np.cumsum(is_first) - 1
        cumulative_documents = np.cumsum(is_new_document)
        document_rank = cumulative_documents - cumulative_documents[is_first][group_ids]
        is_unresolved = ((group_ids == 0) | (group_ids == group_ids[-1])) & (
            document_rank < max(min_documents, 1)
        )
        is_dropped = (
            np.bincount(group_ids[is_new_document])[group_ids] >= min_documents
        ) & ~(is_first & keep_first)
        yield batch.append_column("is_open", pa.array(is_unresolved)).filter(
            is_unresolved | is_dropped
        )


def _resolve_boundary_occurrences(
    unresolved: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Aggregate unresolved occurrences across batches and return those to drop."""
    location = struct(*_DOCUMENT_KEYS, "position")
    first_per_document = unresolved.groupBy(*_HASH_COLUMNS, *_DOCUMENT_KEYS).agg(
        F.min("position").alias("position")
    )
    hash_stats = first_per_document.groupBy(*_HASH_COLUMNS).agg(
        count("*").alias("documents"), F.min(location).alias("first")
    )
    frequent_lines = salted_join(
        unresolved, hash_stats.where(col("documents") >= min_documents), _HASH_COLUMNS
    )
    return frequent_lines.where(
        location != col("first") if keep_first else lit(True)
    ).select(unresolved.columns)
