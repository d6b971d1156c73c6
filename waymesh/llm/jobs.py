"""Report jobs over a directory containing the Parquet tables `documents`, `labels`, `benchmark` and `pages`.

Every report except source divergence returns one row per input row. Large values, such as token ids, are reported
as digests so that runs can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from waymesh.llm import quality_rules
from waymesh.llm.chunks import resolve_tokenizer_path
from waymesh.llm.decontamination import find_contamination
from waymesh.llm.divergence import compute_source_divergence
from waymesh.llm.identifiers import DETECTORS
from waymesh.llm.license_scan import scan_licenses
from waymesh.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from waymesh.llm.periodic_runs import find_runs
from waymesh.llm.quality_model import QualityModel, fit_quality_model
from waymesh.llm.sanitisation import sanitise
from waymesh.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from waymesh.llm.sentence_pieces import encode_pieces
from waymesh.llm.simhash import find_near_duplicates
from waymesh.llm.token_files import TokenFiles
from waymesh.llm.url_filter import UrlRule, fit_url_model, classify_urls
from waymesh.operators.skew import repartition_if_small
from waymesh.sources.scratch import scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_ID = 2
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def _build_span_report(
    df: DataFrame, spans_col: str, kinds: Sequence[str]
) -> DataFrame:
    """Return the span count for each of `kinds`, a digest of those spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*selected_kinds))

    return df.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email addresses, IP addresses, card and phone numbers, and terms that disclose them."""
    return _build_span_report(
        sanitise(_read_documents(spark, data_dir)),
        "spans",
        [detector.kind for detector in DETECTORS],
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents, holding out a deterministic third for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").where(
        f"NOT {_IS_HELD_OUT}"
    )
    return fit_quality_model(_read_documents(spark, data_dir), train_labels)


def report_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and whether it was held out from training."""
    scored = train_quality_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential assignments, access keys, hex keys and other high-entropy strings."""
    return _build_span_report(
        scan_secrets(_read_documents(spark, data_dir)),
        "secrets",
        [pattern.kind for pattern in SECRET_PATTERNS],
    )


def report_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, with a digest of the matched item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def report_rule_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each document's quality metrics and its verdict under the standard policy.

    Also writes the `ledger` and `ablations` tables to `output_dir`. Ablations show the impact of each rule in each
    policy.
    """
    base_dir = output_dir or scratch_folder(spark, "rules").path
    ledger = quality_rules.write_ledger(
        _read_documents(spark, data_dir), f"{base_dir}/ledger"
    )
    quality_rules.compute_ablations(ledger).write.parquet(f"{base_dir}/ablations")
    return quality_rules.apply_policy(ledger, quality_rules.STANDARD).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~quality_rules.passes_policy(quality_rules.BASE)).alias("base_failed"),
        *("kept", "failure_bits", "failed_rules", "policy"),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's distinct declared licenses, plus all findings and their wording differences as JSON."""
    licenses_expr = "array_sort(array_distinct(filter(licenses, found -> found.verdict != 'altered').license))"
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        f"bigint(size({licenses_expr})) AS n_licenses",
        f"array_join({licenses_expr}, ',') AS licenses",
        "to_json(licenses) AS findings",
    )


def report_url_verdicts(
    spark: SparkSession, data_dir: str, labels_table: str | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked by its matching URL rule, falling back to a tree-based model.

    The model is trained on the `url` and `blocked` columns of `labels_table` or, if no table is given, on labels
    derived from the pages themselves.
    """
    model = (
        fit_url_model(read_corpus_table(spark, data_dir, labels_table))
        if labels_table
        else None
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES, model)


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def write_and_list_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, then read back each document's offset, length and checksum."""
    output_path = output_dir or scratch_folder(spark, "tokens").path
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    files = TokenFiles.write(
        read_corpus_table(spark, data_dir, "documents"),
        output_path,
        tokenizer_path,
        END_ID,
    )
    return files.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def with_piece_digests(encoded: DataFrame) -> DataFrame:
    """Return `n_tokens` and digests of a round trip's token ids and decoded text, followed by `ids` and `offsets`."""
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
        "offsets",
    )


def report_piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece. `source_bytes` is the number of bytes the tokens span."""
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    digests = with_piece_digests(
        encode_pieces(_read_documents(spark, data_dir), model_path, round_trip=True)
    )
    source_bytes = expr("bigint(element_at(offsets, -1) - offsets[0])")
    return digests.withColumn("source_bytes", source_bytes).drop("ids", "offsets")


def report_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise divergence (`pair`) and the 200 most distinctive terms (`term`) per language and source."""
    divergence = compute_source_divergence(
        _read_documents(spark, data_dir), min_documents=3, top_terms=200
    )
    combined = divergence.pairs.withColumn("part", lit("pair")).union(
        divergence.terms.withColumn("part", lit("term"))
    )
    return combined.select("lang", "source", "part", "item", "value", "rank")


def report_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and report each document's line counts and cleaned text digest."""
    bitmaps = build_keep_bitmaps(
        _read_documents(spark, data_dir), min_documents=10, keep_first=False
    )
    cleaned = apply_bitmaps(read_corpus_table(spark, data_dir, "documents"), bitmaps)
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, highest-exponent run, and digests of its runs and collapsed text."""
    best_run_expr = """aggregate(runs, get(runs, 0), (best, run) ->
        if(run.length * best.period > best.length * run.period, run, best))"""
    runs_csv_expr = r"array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n'), '')"
    doc_runs = find_runs(docs, min_length=6, min_repeats=4).withColumn(
        "best", expr(best_run_expr)
    )
    return doc_runs.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2({runs_csv_expr}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
