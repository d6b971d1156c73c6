"""Convert raw documents to token IDs: quality filtering, deduplication, decontamination, redaction, tokenisation.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but the last
return the `documents` schema; any other input column is dropped. Null text is treated as an empty string, nulls
in other columns pass through, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, xxhash64

from waymesh.llm.chunks import resolve_tokenizer_path
from waymesh.llm.decontamination import find_contamination
from waymesh.llm.jobs import (
    PIECE_MODEL_FILE,
    read_corpus_table,
    train_quality_model,
    with_piece_digests,
)
from waymesh.llm.secret_scan import redact_secrets, scan_secrets
from waymesh.llm.sentence_pieces import encode_pieces
from waymesh.llm.simhash import drop_near_duplicates
from waymesh.operators.skew import salted_join, repartition_if_small
from waymesh.sources.scratch import releasing_scratch, scratch_folder, stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in `sf_dir`. Duplicate rows score the same."""
    scored_df = train_quality_model(spark, sf_dir).score(
        repartition_if_small(docs), keep=COLUMNS
    )
    return scored_df.where("predicted = 1").select(*COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ID, even if it has exact duplicates."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text. Rows with duplicate or null IDs are checked independently."""
    keyed_df = docs.select(
        *COLUMNS, concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")
    )
    contamination_df = find_contamination(
        keyed_df.selectExpr("row_key AS doc_id", "text"),
        read_corpus_table(spark, sf_dir, "benchmark"),
        slop=0,
    )
    contaminated_keys_df = stage(
        contamination_df.where("n_hit > 0").selectExpr("doc_id AS row_key").distinct()
    )
    return salted_join(
        keyed_df, contaminated_keys_df, "row_key", how="left_anti"
    ).select(*COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and update `n_chars`. No rows are dropped; those without secrets are unchanged."""
    redacted_df = scan_secrets(docs, keep=COLUMNS).withColumn("text", redact_secrets())
    return redacted_df.withColumn(
        "n_chars", expr("if(size(secrets) = 0, n_chars, length(text))")
    ).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each input row's SentencePiece `ids`, their byte `offsets`, and digests of the IDs and decoded text."""
    return with_piece_digests(
        encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL_FILE), round_trip=True)
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each output is written as Parquet for the next stage. A stage's scratch data is deleted once it completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for stage_name, transform in STAGES:
        output_dir = scratch_folder(spark, stage_name)
        with releasing_scratch():
            transform(spark, docs, sf_dir).write.parquet(output_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(output_dir.path)
        previous_dir = output_dir
    return docs
