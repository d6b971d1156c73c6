"""Tests for near-duplicate detection, phrase search and license matching."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import collect_rows, settings
from tests.llm import brute_force
from waymesh.llm import golay
from waymesh.llm.simhash import with_component_ids
from waymesh.session import HOT_KEY_ROWS


def test_golay_keys_include_codeword_of_every_single_bit_neighbour():
    words = np.random.default_rng(1).integers(0, 1 << 23, 50_000)
    keys = golay.codeword_indices(words)
    assert len(np.unique(keys[:, 0])) == 4096
    for bit in range(23):
        assert (
            (keys == golay.codeword_indices(words ^ 1 << bit)[:, :1]).any(axis=1).all()
        )


def collect_component_labels(spark, values, **options):
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed)), "doc_id BIGINT, fingerprint BIGINT"
    )
    return [
        component
        for *_, component in sorted(
            collect_rows(with_component_ids(fingerprints_df, **options))
        )
    ]


def test_links_all_fingerprints_within_hamming_distance_three(spark):
    rng, values = random.Random(1), []
    for bits in (
        bits for weight in (1, 2, 3) for bits in combinations(range(64), weight)
    ):
        values += [value := rng.getrandbits(64), value ^ sum(1 << bit for bit in bits)]
    assert collect_component_labels(spark, values) == [
        doc_id - doc_id % 2 for doc_id in range(len(values))
    ]


@pytest.mark.parametrize("distance", [1, 3])
def test_tiling_skewed_buckets_preserves_components(spark, distance):
    rng = random.Random(2)
    values = [
        sum({1 << rng.randrange(22, 64) for _ in range(4)}) for _ in range(900)
    ] + [7] * 400
    expected = brute_force.cluster_fingerprints(list(enumerate(values)), distance)
    with settings(spark, {HOT_KEY_ROWS: 200}):
        assert collect_component_labels(spark, values, max_distance=distance) == [
            expected[value] for value in values
        ]


def find_phrase_match_positions(words, phrase, slop):
    """Yield (position, is_exact) for each word within a phrase match that has up to `slop` insertions."""
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        candidates = iter(range(start, min(start + len(phrase) + slop, len(words))))
        positions = [
            next((i for i in candidates if words[i] == word), None) for word in phrase
        ]
        if None not in positions:
            yield from (
                (i, positions[-1] + 1 - start == len(phrase))
                for i in range(start, positions[-1] + 1)
            )
