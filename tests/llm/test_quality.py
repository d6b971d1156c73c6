"""Tests for the quality classifier, rule ledger and URL model. The low-quality texts and URLs are synthetic."""

import math
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from waymesh.llm import url_filter
from waymesh.llm.quality_model import FourierFeatures, fit_isotonic_curve

TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(text.split()[:4] * 30),
    lambda text: "\n".join(f"- {line}" for line in text.split("\n")),
)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 5))
    features = FourierFeatures.draw(np.zeros(5), np.ones(5), 8000, 2.0, seed=1)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    scores, probabilities = fit_isotonic_curve(
        [(0.4, 1, 3), (0.1, 0, 2), (0.2, 1, 1), (0.9, 5, 5)]
    )
    assert (scores.tolist(), probabilities.tolist()) == (
        [0.1, 0.2, 0.4, 0.9],
        [0, 0.5, 0.5, 1],
    )


def test_url_features_match_python_reference(spark):
    def get_suffixes(url):
        host, path = urlsplit(url)[1:3]
        host_labels = host.split(".")
        return [
            *(".".join(host_labels[-size:]) for size in (1, 2, 3)),
            host_labels[-1] + "/".join(path.split("/")[:2]),
        ]

    def compute_expected_features(url):
        _, host, path, query, _ = urlsplit(url)
        char_probabilities = [count / len(url) for count in Counter(url).values()]
        yield from map(
            len,
            (
                url,
                host,
                host.split(".")[0],
                path,
                host.split("."),
                re.findall("[^/]+", path),
            ),
        )
        yield from (
            sum(map(str.isdigit, url)) / len(url),
            sum(map(str.isdigit, host)),
            host.count("-"),
            url.count("%"),
        )
        yield from (
            -sum(p * math.log2(p) for p in char_probabilities),
            len(re.findall("[^&]+", query)),
        )
        for i, suffix in enumerate(get_suffixes(url)):
            matches = [
                blocked
                for other_url, blocked in labels.items()
                if get_suffixes(other_url)[i] == suffix
            ]
            yield from (
                (matches.count(True) + 5 * 0.25)
                / (len(matches) - matches.count(None) + 5),
                math.log(1 + len(matches)),
            )

    labels = {
        "http://a-1.b.example.test/en/é%20/?x=1&&y=2#z?": True,
        "https://b.example.test/en/7": False,
        "https://c.example.test": None,
        "ftp://other.invalid//fr#?a=1": False,
    }
    urls_df = url_filter.parse_urls(
        spark.createDataFrame(labels.items(), "url STRING, blocked BOOLEAN"),
        ["blocked"],
    )
    for row in url_filter._with_features(
        urls_df, url_filter._compute_suffix_statistics(urls_df), 0.25
    ).collect():
        assert list(row.features) == pytest.approx(
            list(compute_expected_features(row.url))
        )
