"""Detection of benchmark contamination in training documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_except, coalesce, expr, sort_array

from waymesh.llm.positional_index import PositionalIndex, tokenize_for_index
from waymesh.llm.texts import to_valid_utf8
from waymesh.sources.scratch import scratch_folder


def extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's n-grams as `words`. An item shorter than `ngram_size` yields one, or none without words."""
    texts = benchmark.select("item_id", to_valid_utf8().alias("text"))
    items = texts.select("item_id", tokenize_for_index("text").alias("words")).where(
        "size(words) > 0"
    )
    ngram = f"transform(sequence(first, least(first + {ngram_size}, size(words)) - 1), at -> words[at])"
    ngrams = f"transform(sequence(0, greatest(size(words) - {ngram_size}, 0)), first -> {ngram})"
    return items.selectExpr("item_id", f"explode({ngrams}) AS words")


def find_contamination(
    corpus: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slop: int = 2,
) -> DataFrame:
    """Measure each document's n-gram overlap with the items (`item_id`, `text`) of a benchmark.

    The output columns are `doc_id`, `n_words`, `n_hit` (words covered by an exact n-gram match),
    `item_ids` (items with an exact match, sorted as strings), `near_item_ids` (other items with an n-gram that
    matches with up to `slop` words inserted) and `passages` (word ranges of the exact matches). Pass a stored index
    as `corpus` to check several benchmarks without rescanning the texts.

    Null text has no words in either input. An item with a null id counts towards `n_hit` but is not listed, and
    listed ids are deduplicated. Each document row produces one output row, including duplicates. Other columns are
    ignored, and an empty benchmark matches nothing. A worker needs memory of about 15 times the size of its longest
    text or of 4 MB, whichever is larger.
    """
    if isinstance(corpus, DataFrame):
        corpus = PositionalIndex.build(
            corpus, scratch_folder(corpus.sparkSession, "index").path
        )
    matches = corpus.search(extract_benchmark_ngrams(benchmark, ngram_size), slop)
    matches_by_doc = matches.groupBy("segment", "ordinal").agg(
        expr("collect_set(if(is_exact, struct(start, end), NULL)) AS passages"),
        expr("collect_set(if(is_exact, string(item_id), NULL)) AS item_ids"),
        expr("collect_set(string(item_id)) AS near_item_ids"),
    )
    array_cols = {
        name: sort_array(coalesce(name, array()))
        for name in ("passages", "item_ids", "near_item_ids")
    }
    covered_words = """aggregate(passages, named_struct('words', 0L, 'reach', 0L), (seen, passage) -> named_struct(
        'words', seen.words + greatest(passage.end - greatest(passage.start, seen.reach), 0),
        'reach', greatest(passage.end, seen.reach))).words"""
    return (
        corpus.documents()
        .join(matches_by_doc, ["segment", "ordinal"], "left")
        .withColumns(array_cols)
        .withColumns(
            {
                "n_hit": expr(covered_words),
                "near_item_ids": array_except("near_item_ids", "item_ids"),
            }
        )
        .select("doc_id", "n_words", "n_hit", "item_ids", "near_item_ids", "passages")
    )
