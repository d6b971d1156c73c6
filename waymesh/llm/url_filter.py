"""URL classification by allow and block rules, falling back to gradient-boosted trees on lexical features."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
    xxhash64,
)

from waymesh.functions.frames import union_all, with_computed
from waymesh.functions.sql import ascii_lower
from waymesh.llm.texts import to_valid_utf8
from waymesh.operators.skew import hot_keys, salted_join
from waymesh.sources.scratch import stage, stage_measured, stage_concurrently


class UrlRule(NamedTuple):
    """An `allow` or `block` rule matching URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


# Keywords that indicate gambling, adult, pharmacy and advertising sites.
ABUSE_WORDS = (
    *("bet", "bets", "casino", "lottery", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)

_LENGTH = "greatest(length(url), 1)"
_CHAR_FREQUENCIES = f"transform(array_distinct(split(url, '')), symbol -> 1 - length(replace(url, symbol)) / {_LENGTH})"
_LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "first_label_length": "length(substring_index(host, '.', 1))",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": f"regexp_count(url, '[0-9]') / {_LENGTH}",
    "host_digits": "regexp_count(host, '[0-9]')",
    "host_hyphens": "regexp_count(host, '-')",
    "escapes": "regexp_count(url, '%')",
    "entropy": f"aggregate({_CHAR_FREQUENCIES}, 0D, (bits, share) -> bits - coalesce(share * log2(share), 0))",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*+[?]([^#]*)'), '[^&]+')",
}
# Grouping keys for statistics: the host's last one, two and three labels, and the TLD plus the first path segment.
_SUFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "subdomain": "substring_index(host, '.', -3)",
    "section": "concat(substring_index(host, '.', -1), substring_index(path, '/', 2))",
}
_SMOOTHING_PSEUDO_COUNT = 5
_FOLDS = (0, 1)
_FOLD_SQL = f"pmod(hash(url), {len(_FOLDS)})"
_TRAINING_ROWS_PER_TASK = 25_000
# Matches the elements that describe a site: the title, the footer, and the description and keywords meta tags.
_PAGE_METADATA_PATTERN = (
    r"(?i)<(?:title|footer)\b[^<]*+|<meta\b(?=[^<>]*?(?:description|keywords))[^<>]*+"
)
_MIN_CLEAN_WORDS = 50


def parse_urls(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Return the `keep` columns, the `url` (empty if null), its lowercased `host` and its `path`.

    Host and path are empty if the URL has no `://`. A port or user name counts as part of the host.
    """
    pattern = "://([^/?#]*)([^?#]*)"
    urls = pages.select(*keep, to_valid_utf8("url").alias("url"))
    parsed = with_computed(
        urls,
        host=regexp_extract("url", pattern, 1),
        path=regexp_extract("url", pattern, 2),
    )
    return parsed.withColumn("host", expr(ascii_lower("host")))


def apply_url_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest matching `rule` and its `verdict` to each parsed URL. Ties go to the first rule listed."""
    matches = (
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    longest_match = coalesce(*matches, lit(None).cast("array<string>"))
    return urls.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def _with_suffixes(urls: DataFrame) -> DataFrame:
    return urls.withColumns({name: expr(sql) for name, sql in _SUFFIXES.items()})


def _compute_suffix_statistics(urls: DataFrame) -> list[DataFrame]:
    """Return one table per suffix type, with the total URL count and the labelled and blocked counts per fold."""
    predicates = {"urls": "true"}
    for fold in _FOLDS:
        predicates[f"labelled_{fold}"] = f"blocked IS NOT NULL AND {_FOLD_SQL} = {fold}"
        predicates[f"blocked_{fold}"] = f"blocked AND {_FOLD_SQL} = {fold}"

    def count_by_suffix(suffix: str) -> DataFrame:
        counts = (
            expr(f"count_if({predicate}) AS {suffix}_{name}")
            for name, predicate in predicates.items()
        )
        return _with_suffixes(urls).groupBy(suffix).agg(*counts)

    return stage_concurrently(*map(count_by_suffix, _SUFFIXES))


def _with_features(
    urls: DataFrame,
    suffix_stats: list[DataFrame],
    prior: float,
    out_of_fold: bool = False,
) -> DataFrame:
    """Add the `features` vector. For training, `out_of_fold` takes suffix block rates from the other fold."""

    def sum_folds(column: str) -> str:
        counts = {fold: f"coalesce({column}_{fold}, 0)" for fold in _FOLDS}
        return " + ".join(
            f"if({_FOLD_SQL} = {fold}, 0, {n})" if out_of_fold else n
            for fold, n in counts.items()
        )

    features = list(_LEXICAL_FEATURES.values())
    for name in _SUFFIXES:
        blocked = sum_folds(f"{name}_blocked")
        labelled = sum_folds(f"{name}_labelled")
        features.append(
            f"({blocked} + {_SMOOTHING_PSEUDO_COUNT * prior}D) / ({labelled} + {_SMOOTHING_PSEUDO_COUNT})"
        )
        features.append(f"ln(1 + coalesce({name}_urls, 0))")
    vector = array_to_vector(
        array(*(expr(f"double({feature})") for feature in features))
    )
    joined = keyed = _with_suffixes(urls)
    for name, statistics in zip(_SUFFIXES, suffix_stats):
        joined = salted_join(joined, statistics, name, hot_keys(keyed, name), "left")
    return joined.select(*urls.columns, vector.alias("features"))


@dataclass(frozen=True)
class UrlModel:
    """Suffix statistics, the prior block rate, and a GBT model, which is None if there were fewer than two classes."""

    suffixes: list[DataFrame]
    prior: float
    trees: GBTClassificationModel | None

    def score(self, urls: DataFrame) -> DataFrame:
        """Add a `block_score` between 0 and 1 to parsed URLs."""
        if self.trees is None:
            return urls.withColumn("block_score", lit(self.prior))
        scored = self.trees.transform(_with_features(urls, self.suffixes, self.prior))
        return scored.select(
            *urls.columns,
            F.round(vector_to_array("probability")[1], 6).alias("block_score"),
        )


def fit_url_model(
    labels: DataFrame, trees: int = 12, depth: int = 4, max_rows: int = 500_000
) -> UrlModel:
    """Fit a model on rows of `url` and `blocked`.

    Suffix statistics cover all rows, including unlabelled ones. The trees are fitted on the distinct labelled
    rows, or on a deterministic sample of about `max_rows` of them. With no labels every URL scores 0, and with a
    single class every URL is assigned that class.
    """
    urls = parse_urls(labels, ["blocked"])
    examples, metrics = stage_measured(
        urls.where("blocked IS NOT NULL").distinct(),
        size=count("*"),
        prior=expr("zeroifnull(avg(int(blocked)))"),
    )
    suffix_stats = _compute_suffix_statistics(urls)
    n_examples = metrics["size"]
    prior = metrics["prior"]
    if prior in (0, 1):
        return UrlModel(suffix_stats, prior, None)
    sample = examples.where(pmod(xxhash64("url"), lit(n_examples)) < max_rows)
    rows = _with_features(sample, suffix_stats, prior, out_of_fold=True).withColumn(
        "label", col("blocked").cast("double")
    )
    n_partitions = 1 + min(n_examples, max_rows) // _TRAINING_ROWS_PER_TASK
    training = stage(
        rows.repartition(n_partitions, "url")
        .sortWithinPartitions("url", "label")
        .select("features", "label")
    )
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=1
    )
    return UrlModel(suffix_stats, prior, classifier.fit(training))


def label_by_content(
    pages: DataFrame, abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Return each `url` with a `blocked` label derived from its page's `html`. The URL itself is not inspected.

    The label is true if the page metadata contains any of `abuse_words`, and false if the page text is long enough
    and contains none of them. All other rows, including those without HTML, get a null label.
    """
    html = to_valid_utf8("html") if "html" in map(str.lower, pages.columns) else lit("")
    pattern = rf"(?iU)\b(?:{'|'.join(map(re.escape, abuse_words))})\b"
    parsed = with_computed(
        pages.select("url", html.alias("html")),
        described=array_join(
            regexp_extract_all("html", lit(_PAGE_METADATA_PATTERN), 0), " "
        ),
        text=regexp_replace("html", "<[^<>]*+>", " "),
    )
    is_clean = col("text").rlike(rf"^(?:\s*+\S++){{{_MIN_CLEAN_WORDS}}}") & ~col(
        "text"
    ).rlike(pattern)
    return parsed.select(
        "url",
        when(col("described").rlike(pattern), True)
        .when(is_clean, False)
        .alias("blocked"),
    )


def cross_validate_url_model(
    labels: DataFrame, folds: int = 3, **fit_params: int
) -> DataFrame:
    """Return the `precision` and `recall` of blocking, using k-fold cross-validation grouped by host."""
    urls = stage(
        parse_urls(labels, ["blocked"]).withColumn(
            "fold", pmod(xxhash64("host"), folds)
        )
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        model = fit_url_model(
            urls.select("url", when(~is_held_out, col("blocked")).alias("blocked")),
            **fit_params,
        )
        return model.score(urls.where(is_held_out).dropna(subset="blocked"))

    return union_all(*map(score_fold, range(folds))).selectExpr(
        "count(*) AS labelled",
        "try_divide(count_if(blocked AND block_score > 0.5), count_if(block_score > 0.5)) AS precision",
        "try_divide(count_if(blocked AND block_score > 0.5), count_if(blocked)) AS recall",
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel | None = None
) -> DataFrame:
    """Classify each `url`, returning `page_id`, `host`, `path`, the matching `rule`, `verdict` and `block_score`.

    A matching rule sets the verdict. Otherwise `rule` is null, and the verdict is `block` only if the score is
    strictly above 0.5. If no `model` is given, one is fitted on the `label_by_content` labels of these pages.

    A null URL is treated as empty and matches no rule. Each input row gives one output row, including duplicates.
    Extra columns other than `html` are ignored; empty input gives empty output. A task holds one page in memory at
    a time, using a few times the page's size.
    """
    urls = stage(apply_url_rules(parse_urls(pages), rules))
    model = model or fit_url_model(stage(label_by_content(pages)))
    verdict = "coalesce(verdict, if(block_score > 0.5, 'block', 'allow')) AS verdict"
    return model.score(urls).selectExpr(
        "page_id", "host", "path", "rule", verdict, "block_score"
    )
