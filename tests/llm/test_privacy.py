"""Tests for sanitisation and secret scanning. All names, numbers and credentials are synthetic."""

import random
from math import comb

import pytest
from waymesh.llm import sanitisation
from waymesh.llm.identifiers import DETECTORS, find_mentions

FAKE_API_KEY = "Zx8Qw3Lm9Kp2Rt7Vb5Nc1HdF"


@pytest.mark.parametrize(
    "counts", [(64, 4, 1, 1), (64, 4, 8, 4), (10_000, 10, 12, 3), (10, 9, 8, 1)]
)
def test_cooccurrence_p_value_matches_hypergeometric_tail(counts):
    n_docs, n_entity, n_term, n_both = counts
    tail_count = sum(
        comb(n_entity, k) * comb(n_docs - n_entity, n_term - k)
        for k in range(n_both, n_term + 1)
    )
    assert sanitisation._cooccurrence_p_value(*counts) == pytest.approx(
        tail_count / comb(n_docs, n_term)
    )


def test_long_runs_without_an_identifier_take_linear_time():
    assert not find_mentions(
        " ".join(["a" * 10**6 + "@", "7" * 10**6 + ".1.1.1", "+1" + "(" * 10**6]),
        DETECTORS,
    )
