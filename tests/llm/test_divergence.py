"""Tests for the source divergence audit and its underlying vocabulary."""

import random
from collections import Counter
from itertools import chain, pairwise

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, collect_rows
from waymesh.llm import divergence, sql, vocabulary
from waymesh.llm.divergence import compute_source_divergence
from waymesh.llm.vocabulary import find_frequent_terms

COLUMNS = "text STRING, lang STRING, source STRING"


def flatten_audit(audit):
    return [
        (*row[:2], part, *row[2:])
        for part, df in zip(("pair", "term"), audit)
        for row in collect_rows(df)
    ]


def test_term_contributions_match_reference_and_sum_to_pair_divergence(crowded):
    rng = random.Random(3)
    words = ["a", "b", "é", "z", "word", "longer", "😀", "rare"]
    vocabs = {"": words[:5], "hot": words[2:], "web": words[1:4], "silent": ["7"]}
    rows = [
        (" ".join(rng.choices(vocab, k=12)), "en", source or None)
        for source, vocab in [*vocabs.items()] * 6
    ]
    audit = compute_source_divergence(
        crowded.createDataFrame(rows, COLUMNS), min_documents=1
    )
    counts = {
        name: Counter(
            " ".join(row[0] for row in rows if (row[2] or "") == name).split()
        )
        for name in vocabs
    }
    distributions = {
        source: {
            word: 1
            + 10**9 * (count[word] + 1) // sum(count[other] + 1 for other in words)
            for word in words
        }
        for source, count in counts.items()
    }
    expected, pairs = [], collect_rows(audit.pairs)
    for lang, source, item, total, _ in pairs:
        p, q = distributions[source], distributions[item]
        contributions = {word: (p[word] - q[word]) ** 2 // q[word] for word in words}
        assert sum(contributions.values()) == total
        observed = (
            word for word in words if counts[source][word] or counts[item][word]
        )
        for rank, word in enumerate(
            sorted(observed, key=lambda word: (-contributions[word], word.encode()))[
                :6
            ],
            1,
        ):
            expected.append(
                (lang, source, item, word, p[word], q[word], contributions[word], rank)
            )
    requested_pairs = [
        *pairs,
        pairs[0],
        ("en", "web", "unknown", 0, 0),
        (None, None, None, 0, 0),
    ]
    requested_pairs = crowded.createDataFrame(
        requested_pairs, "lang STRING, source STRING, item STRING, term BIGINT, p INT"
    )
    assert_same_rows(audit.explain(requested_pairs, top_terms=6), expected)


def test_prefixes_are_counted_once_per_document_and_pruned_when_rare(
    spark, monkeypatch
):
    def spy_stage_measured(counts_df, **metrics):
        staged_df, metric_values = stage_measured(counts_df, **metrics)
        levels.append(dict(collect_rows(staged_df.select("term", "documents"))))
        return staged_df, metric_values

    levels = []
    stage_measured = vocabulary.stage_measured
    monkeypatch.setattr(vocabulary, "stage_measured", spy_stage_measured)
    stem = "abcdefghijklmno"
    texts = [
        f"abcd abcdé {stem}{end} {stem}é{end} {end * 5000} wxyz{end}a wxyz{end}b wxyz{end}c"
        for end in "pqr"
    ]
    docs_df = spark.createDataFrame([(text, "en", "web") for text in texts], COLUMNS)
    assert_same_rows(
        find_frequent_terms(docs_df, 3).select("term", "count"),
        [(b"abcd", 3), ("abcdé".encode(), 3)],
    )
    for (prev_width, width), frequent_prefixes in zip(
        pairwise([0, 4, 16, 64]), levels, strict=True
    ):
        prefixes = (
            {term[:width] for term in text.encode().split() if len(term) >= prev_width}
            for text in texts
        )
        doc_frequencies = Counter(chain.from_iterable(prefixes))
        assert frequent_prefixes == {
            prefix: count for prefix, count in doc_frequencies.items() if count >= 3
        }


def test_term_frequencies_are_exact_for_trillions_of_occurrences(spark):
    count = 3 * 10**12 + 1
    total = 7 * 10**13
    n_terms = 10**9
    df = (
        spark.range(1)
        .withColumn("n_terms", lit(n_terms))
        .selectExpr(divergence._share_sql(f"{count}L", f"{total}L"))
    )
    assert collect_rows(df) == [(1 + 10**9 * (count + 1) // (total + n_terms),)]
