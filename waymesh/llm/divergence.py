"""Vocabulary divergence between the sources of a language, and each source's most distinctive terms.

A *group* is one source's documents in one language. Given V retained terms with N occurrences, a term with count c
has the *share* (smoothed, scaled frequency) 1 + floor(10^9 (c + 1) / (N + V)). Shares p and q contribute
floor((p - q)^2 / q) to the chi-squared divergence. Integer arithmetic makes results independent of summation order.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from waymesh.functions.frames import union_all
from waymesh.llm.texts import to_valid_utf8
from waymesh.llm.vocabulary import find_frequent_terms
from waymesh.operators.skew import join_many_to_many, salted_join
from waymesh.sources.scratch import stage

_SCALE = 10**9
_GROUP_KEYS = ["lang", "source"]
_CHI_SQUARE_TERM_SQL = "(p - q) * (p - q) div q AS value"


class Divergence(NamedTuple):
    """Two result tables (`lang`, `source`, `item`, `value`, `rank`), and the underlying `shares` and `groups`.

    In `pairs`, `item` is another source in the same language and `value` is the group's divergence from it, summed
    over all retained terms. In `terms`, `item` is a term with a higher share in the group than in the language
    overall, and `value` is its chi-squared contribution.
    """

    pairs: DataFrame
    terms: DataFrame
    shares: DataFrame
    groups: DataFrame

    def explain(self, pairs: DataFrame, top_terms: int = 20) -> DataFrame:
        """Return the top contributors to each pair's divergence: `term`, shares `p` and `q`, `value` and `rank`.

        Only terms used by either source are ranked, with ties broken by byte order. Pairs are deduplicated, pairs
        with an unknown group produce no rows, and other columns are ignored. The texts are not rescanned.
        """
        selected, sides = stage(pairs.select(*_GROUP_KEYS, "item").distinct()), {
            "source": "p",
            "item": "q",
        }
        for side, share in sides.items():
            defaults = self.groups.selectExpr(
                "lang",
                f"source AS {side}",
                f"{_share_sql('0', 'group_total')} AS no_{share}",
            )
            selected = stage(salted_join(selected, defaults, ["lang", side]))

        def join_term_shares(side: str, share: str) -> DataFrame:
            observed = self.shares.selectExpr(
                "to_json(array(lang, source)) AS name", "term", f"p AS {share}"
            )
            return join_many_to_many(
                observed,
                selected.selectExpr("*", f"to_json(array(lang, {side})) AS name"),
                "name",
            )

        by_term = union_all(*map(join_term_shares, sides, sides.values())).groupBy(
            *_GROUP_KEYS, "item", "term"
        )
        pair_shares = by_term.agg(
            *(
                expr(f"coalesce(max({share}), max(no_{share})) AS {share}")
                for share in sides.values()
            )
        )
        terms = pair_shares.selectExpr(
            *_GROUP_KEYS, "item", "string(term) AS term", "p", "q", _CHI_SQUARE_TERM_SQL
        )
        return _with_rank(terms, [*_GROUP_KEYS, "item"], "term").where(
            col("rank") <= top_terms
        )


class TilingConfig(NamedTuple):
    """Approximate number of sources and terms that one task compares at a time. Does not affect results."""

    sources: int = 64
    terms: int = 8192


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    tiling: TilingConfig = TilingConfig(),
) -> Divergence:
    """Compare the sources of each `lang` over the terms that occur in at least `min_documents` of its documents.

    Ranks start at 1 within each group, by descending value, with ties broken by the item's UTF-8 byte order. All
    pairs are returned, and up to `top_terms` terms per group.

    A null `text`, `lang` or `source` is treated as an empty string. A group without terms still has pairs, whose
    value is 0 if the language retains no terms. Every row counts as a document, including duplicates. Other columns
    are ignored, and empty input produces empty output. A worker needs about 150 MB of memory plus 15 times the size
    of its longest text.
    """
    counts = find_frequent_terms(docs, min_documents)
    groups = _compute_group_totals(docs, counts)
    shares = salted_join(counts, groups, _GROUP_KEYS).withColumn(
        "p", expr(_share_sql("count", "group_total"))
    )

    overrepresented = shares.withColumn(
        "q", expr(_share_sql("occurrences", "lang_total"))
    ).where("p > q")
    terms = overrepresented.selectExpr(
        *_GROUP_KEYS, "string(term) AS item", _CHI_SQUARE_TERM_SQL
    )
    pairs = _with_rank(_compute_pairwise_divergence(shares, groups, tiling))
    return Divergence(
        pairs, _with_rank(terms).where(col("rank") <= top_terms), shares, groups
    )


def _share_sql(count: str, total: str) -> str:
    """Return SQL for a share. Above about nine billion occurrences, it falls back to much slower decimal arithmetic."""
    scaled = (
        f"try_multiply({count} + 1L, {_SCALE})",
        f"CAST({count} + 1 AS DECIMAL(19)) * {_SCALE}",
    )
    return f"1 + coalesce({', '.join(f'{product} div greatest({total} + n_terms, 1)' for product in scaled)})"


def _with_rank(
    df: DataFrame, partition_cols: Sequence[str] = _GROUP_KEYS, tiebreaker: str = "item"
) -> DataFrame:
    return df.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("value"), tiebreaker)
        ),
    )


def _compute_group_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's `group_total` of occurrences, and its language's `lang_total`, `n_terms` and `n_sources`."""
    doc_groups = docs.select(*(to_valid_utf8(name).alias(name) for name in _GROUP_KEYS))
    group_aggs = (
        "zeroifnull(sum(count)) AS group_total",
        "count_if(is_first_source) AS first_terms",
    )
    totals = stage(
        union_all(doc_groups, counts).groupBy(*_GROUP_KEYS).agg(*map(expr, group_aggs))
    )
    lang_aggs = (
        "sum(group_total) AS lang_total",
        "sum(first_terms) AS n_terms",
        "count(*) AS n_sources",
    )
    return stage(
        salted_join(totals, totals.groupBy("lang").agg(*map(expr, lang_aggs)), "lang")
    )


def _compute_pairwise_divergence(
    shares: DataFrame, groups: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Compute each group's divergence (`value`) from every other source (`item`) in its language.

    The source-by-term matrix is tiled into bands of sources and blocks of terms. A cell covers one block and two
    bands. It receives its sources' observed term shares, plus one null-term row per source with the default share
    for unseen terms. It returns one partial sum per pair, which avoids shuffling a row per source pair and term.
    """
    n_blocks = f"(1 + n_terms div {tiling.terms})"
    n_bands = f"(1 + (n_sources - 1) div {tiling.sources})"
    observed = shares.withColumn("block", expr(f"pmod(xxhash64(term), {n_blocks})"))
    all_blocks = f"explode(sequence(0, {n_blocks} - 1)) AS block"
    defaults = groups.selectExpr(
        "*", f"{_share_sql('0', 'group_total')} AS p", all_blocks
    )
    tiled = union_all(observed, defaults).where("n_sources > 1")
    tiled = tiled.selectExpr(
        "*",
        f"pmod(xxhash64(source), {n_bands}) AS band",
        f"explode(sequence(0, {n_bands} - 1))",
    )
    cells = tiled.selectExpr(
        *("lang", "block", "least(band, col) AS low", "greatest(band, col) AS high"),
        *("band", "source", "term", "p", "n_terms"),
    ).groupBy("lang", "block", "low", "high")
    partial_sums = cells.applyInArrow(
        _compare_cell, "lang STRING, source STRING, item STRING, value BIGINT"
    )
    return partial_sums.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))


def _compare_cell(key: tuple, cell: pa.Table) -> pa.Table:
    """Compute the partial divergence of each source pair in one cell.

    Block 0 adds a baseline that treats every term as unseen in both sources. Each block then corrects the baseline
    for its observed terms.
    """

    def chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    lang, block, low, high = (part.as_py() for part in key)
    sources = cell.filter(cell["term"].is_null())
    observed = cell.drop_null()
    band = sources["band"].to_numpy()
    defaults = sources["p"].to_numpy()
    terms = observed["term"].combine_chunks().dictionary_encode()
    source_idx = pc.index_in(observed["source"], sources["source"]).to_numpy()
    term_idx = terms.indices.to_numpy()
    shares = observed["p"].to_numpy()
    share_matrix = np.tile(defaults, (len(terms.dictionary), 1))
    share_matrix[term_idx, source_idx] = shares

    sums = chi_square_term(defaults[:, None], defaults) * (
        0 if block else cell["n_terms"][0].as_py()
    )
    terms_per_source = np.bincount(source_idx, minlength=len(defaults))
    for i, (row, p) in enumerate(zip(sums, defaults)):
        np.add.at(row, source_idx, chi_square_term(p, shares))
        row -= terms_per_source * chi_square_term(p, defaults)
        source_rows = np.flatnonzero(source_idx == i)
        other_shares = share_matrix[term_idx[source_rows]]
        row += (
            chi_square_term(shares[source_rows, None], other_shares)
            - chi_square_term(p, other_shares)
        ).sum(axis=0)
    source, item = np.nonzero(
        ~np.eye(len(band), dtype=bool) if low == high else band[:, None] != band
    )
    names = {
        "source": sources["source"].take(source),
        "item": sources["source"].take(item),
    }
    return pa.table(
        {"lang": pa.repeat(lang, len(source)), **names, "value": sums[source, item]}
    )
