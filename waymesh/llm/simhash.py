"""Near-duplicate detection with SimHash, using an exact search for fingerprints within Hamming distance 3.

Each fingerprint is split into three segments. By the pigeonhole principle, three differing bits either leave one
segment identical and another with at most one difference, or fall one per segment and leave half of the second and
half of the third identical. In both cases about 21 bits match exactly and serve as the blocking key that Spark
partitions by, and another segment differs by at most one bit, which its Golay keys tolerate. Fingerprints that
match on both keys are compared in full.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct
from xxhash import xxh64_intdigest

from waymesh.functions.ragged import (
    bounded_slices,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)
from waymesh.graph.blocks import Graph
from waymesh.graph.components import component_labels
from waymesh.graph.local import min_connected_index
from waymesh.llm import golay
from waymesh.llm.texts import WHITESPACE, Packed, Words, map_texts
from waymesh.operators.proximity import hot_cell_threshold
from waymesh.operators.skew import hot_keys, salted_join
from waymesh.session import shuffle_partitions
from waymesh.sources.scratch import stage, stage_with_count, stage_measured

MAX_DISTANCE = 3

_SEED = 42
# A bucket gets about 1 in 2^20 unrelated fingerprints, which Golay keys filter out. Only a larger share is skew.
_SKEWED_BUCKET_THRESHOLD = 1 << 18
_ROWS_PER_SHARD = 200_000
_PAIR_BATCH_SIZE = 1 << 20
_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))


def _bitmask(*bit_ranges: range) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(
        -(1 << bit) if bit == 63 else 1 << bit
        for bit_range in bit_ranges
        for bit in bit_range
    )


# One scheme per pigeonhole case: the exact-match mask, and the segments of which one differs by at most one bit.
_BLOCKING_SCHEMES = [
    *(
        (_bitmask(exact), [other for other in _SEGMENTS if other != exact])
        for exact in _SEGMENTS
    ),
    *(
        (_bitmask(*halves), _SEGMENTS[:1])
        for halves in product(*((bits[:10], bits[10:]) for bits in _SEGMENTS[1:]))
    ),
]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and a 64-bit `fingerprint`, the bitwise majority of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces. A text shorter than `shingle_words` is a single
    shingle, and a text with no words has fingerprint 0.
    """

    def kernel(texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(Packed.of(texts).ascii_lower(), WHITESPACE)
        width = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(width > 0, words.counts - width + 1, 0)
        starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], n_shingles)
        joined, offsets = Packed.of(
            pc.binary_join_element_wise(
                words.packed.array().cast(pa.binary()), b"", b" "
            )
        )
        bounds = zip(
            offsets[starts].tolist(),
            (offsets[starts + np.repeat(width, n_shingles)] - 1).tolist(),
        )
        hashes = np.fromiter(
            (xxh64_intdigest(joined[start:end], _SEED) for start, end in bounds),
            "<u8",
            len(starts),
        )
        return [_majority_bits(hashes, n_shingles)]

    return map_texts(docs, kernel, "fingerprint BIGINT", keep)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each run of hashes. Votes are counted per byte value, not per bit."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = sizes_to_run_ids(counts) << 8
    votes = [
        np.bincount(bin_offsets | byte, minlength=len(counts) << 8).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _find_candidate_pairs(
    buckets: np.ndarray, segments: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-bucket row pairs where a Golay key of the first row matches the second row's codeword."""
    indices = golay.codeword_indices(segments)
    keys = buckets[:, None] << golay.INDEX_BITS | indices
    order = np.argsort(keys[:, 0])
    probe_rows = np.nonzero(indices >= 0)[0]
    probe_keys = keys[indices >= 0]
    starts, ends = (
        np.searchsorted(keys[order, 0], probe_keys, side) for side in ("left", "right")
    )
    sizes = ends - starts
    for batch in bounded_slices(sizes, _PAIR_BATCH_SIZE):
        yield np.repeat(probe_rows[batch], sizes[batch]), order[
            concat_ranges(starts[batch], sizes[batch])
        ]


def _find_spanning_edges(shard: pa.Table, max_distance: int) -> pa.Table:
    """Verify a shard's candidate pairs by Hamming distance and return an edge from each match to its component root."""
    fingerprints, scheme_ids, buckets = (
        shard[name].to_numpy() for name in ("fingerprint", "case_no", "bucket")
    )
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    for bits in _SEGMENTS:
        rows = np.flatnonzero(
            np.array([bits in fuzzy for _, fuzzy in _BLOCKING_SCHEMES])[scheme_ids]
        )
        row_fingerprints = fingerprints[rows].view(np.uint64)
        row_nodes = node_indices[rows]
        for a, b in _find_candidate_pairs(
            buckets[rows], fingerprints[rows] >> bits.start & (1 << len(bits)) - 1
        ):
            is_match = (
                np.bitwise_count(row_fingerprints[a] ^ row_fingerprints[b])
                <= max_distance
            )
            root = min_connected_index(
                len(nodes), root[row_nodes[a[is_match]]], root[row_nodes[b[is_match]]]
            )[root]
    is_non_root = root != np.arange(len(nodes))
    return pa.table({"src": nodes[is_non_root], "dst": nodes[root[is_non_root]]})


def _links(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int
) -> DataFrame:
    """Find edges between distinct fingerprints. Skewed buckets are tiled, and each tile pair is compared separately."""
    spark = fingerprints.sparkSession
    keys_sql = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)"
        for i, (mask, _) in enumerate(_BLOCKING_SCHEMES)
    )
    keyed = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({keys_sql})) AS (case_no, anchor)"
    )
    skew_threshold = (
        hot_cell_threshold(spark) + n_fingerprints // _SKEWED_BUCKET_THRESHOLD
    )
    tiled = hot_keys(keyed, "anchor", skew_threshold).with_salts(
        keyed, col("anchor"), "tiles"
    )
    paired = tiled.selectExpr(
        "*",
        "pmod(hash(fingerprint), tiles) AS own",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    bucket = "xxhash64(anchor, least(own, other), greatest(own, other))"
    n_shards = max(
        shuffle_partitions(spark),
        math.ceil(n_fingerprints * len(_BLOCKING_SCHEMES) / _ROWS_PER_SHARD),
    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        return _find_spanning_edges(shard, max_distance)

    rows = paired.selectExpr(
        "fingerprint",
        "case_no",
        f"{bucket} AS bucket",
        f"int(pmod({bucket}, {n_shards})) AS shard",
    )
    by_shard = rows.repartitionById(shuffle_partitions(spark), "shard").groupBy("shard")
    return by_shard.applyInArrow(find_shard_edges, "src BIGINT, dst BIGINT").distinct()


def with_component_ids(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add `component_id`, the smallest id in the connected component, to rows of `doc_id` and `fingerprint`."""
    components = _find_connected_components(fingerprints, max_distance).drop("label")
    return salted_join(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _find_connected_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to its `component_id` and a `label` unique per component even if ids repeat."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the search is exact for distances from 0 to {MAX_DISTANCE} only"
        )
    distinct, n_distinct = stage_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges, n_edges = stage_with_count(_links(distinct, n_distinct, max_distance))
    labels = component_labels(
        Graph.contracted(edges.withColumn("locality", col("src")), n_edges)
    )
    members = stage(
        distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    min_ids = members.groupBy("label").agg(F.min("first_id").alias("component_id"))
    connected = salted_join(members.select("fingerprint", "label"), min_ids, "label")
    components = distinct.join(connected, "fingerprint", "left")
    label_sql = "coalesce(label, fingerprint) AS label"
    id_sql = "coalesce(component_id, first_id) AS component_id"
    return stage(components.selectExpr("fingerprint", label_sql, id_sql))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id among it and its near-duplicates.

    Identical fingerprints are deduplicated before the search, however many there are. Null texts and texts with no
    words have fingerprint 0 and so share a component. Tied bit votes resolve to 0. Duplicate rows are preserved.
    A component's id is null only if all its ids are null. Other columns are ignored; empty input gives empty output.
    A worker needs about 200 bytes per word of its longest text.
    """
    return with_component_ids(
        stage(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all its columns.

    Rows with the same id, including null, are distinguished by fingerprint, so unrelated texts are all kept and ids
    may repeat in the result. Within a group, ties on id are broken by keeping the text that sorts first.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words))
    labelled = salted_join(
        fingerprints,
        _find_connected_components(fingerprints, max_distance),
        "fingerprint",
    )
    members = stage(labelled.withColumn("id", struct("doc_id")))
    is_canonical = "doc_id <=> component_id"
    id_stats = members.groupBy("id").agg(
        count("*").alias("rows"), expr(f"any({is_canonical}) AS leads")
    )
    flagged_ids, metrics = stage_measured(
        id_stats.where("rows > 1 OR NOT leads"), shared=expr("count_if(leads)")
    )
    keyed = docs.select(struct("doc_id").alias("id"), struct("*").alias("doc"))
    deduped = salted_join(
        keyed, flagged_ids.select("id"), "id", how="left_anti"
    ).select("doc.*")
    if not metrics["shared"]:
        return deduped
    ambiguous = stage(
        salted_join(
            keyed, flagged_ids.where("leads").select("id"), "id", how="left_semi"
        )
    )
    candidates = stage(
        compute_fingerprints(
            ambiguous.select("*", "doc.text"), shingle_words, ambiguous.columns
        )
    )
    canonical_keys = (
        members.where(is_canonical).select("id", "fingerprint", "label").distinct()
    )
    candidates = salted_join(candidates, canonical_keys, ["id", "fingerprint"])
    return deduped.union(
        candidates.groupBy("label")
        .agg(expr("min_by(doc, struct(doc.text)) AS doc"))
        .select("doc.*")
    )
