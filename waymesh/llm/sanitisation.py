"""Redact personal identifiers (PII) and the terms that could be used to re-identify them.

Redacting a phone number is of little use if a rare name next to it co-occurs with that number across the corpus.
A term t reveals PMI(c; t) = log(p(c, t) / (p(c) p(t))) about an entity c, whose total information content is
IC(c) = -log p(c). Their ratio is the term's *disclosure*: 1 if the term only ever occurs with the entity, 0
if the two are independent (Sanchez and Batet, "C-sanitized", 2016). Probabilities are relative document frequencies.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import compress
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    count,
    expr,
    first,
    lit,
    log,
    try_divide,
    xxhash64,
)

from waymesh.functions.frames import union_all
from waymesh.functions.ragged import sizes_to_run_ids, run_starts
from waymesh.llm.identifiers import DETECTORS, Detector, Mention, find_mentions
from waymesh.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    Packed,
    Words,
    slice_batches,
    map_texts,
    to_valid_utf8,
)
from waymesh.operators.skew import join_many_to_many, salted_join
from waymesh.sources.scratch import stage, stage_with_count, stage_measured

_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
_WORD = re.compile(f"[^{re.escape(ASCII_NON_ALPHANUMERIC.decode())}]+")
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_COUNT_SLICE_BYTES = 4 << 20
# Bitmap size in 64-bit words, which also caps the number of broadcast rows.
_BITMAP_FILTER_WORDS = 1 << 20
# Texts with more entities than this are dense (e.g. directories) and skip the full entity-term cross product.
_DENSE_TEXT_ENTITY_THRESHOLD = 8


@dataclass(frozen=True)
class ProtectionPolicy:
    """Detectors and disclosure thresholds for sanitisation.

    A term and an entity co-occur if they appear in the same text, at any distance. The term is risky if its disclosure
    exceeds `max_disclosure` and the co-occurrence p-value from Fisher's exact test is at most `significance`. A single
    document can be significant if both are rare. There is no multiple-testing correction, which errs towards
    over-redaction. A term is generalised to its entry in `broader`, falling back to its first `stem_length` characters
    followed by an asterisk.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    significance: float = 0.05
    stem_length: int = 3
    broader: Mapping[str, str] = field(default_factory=dict)

    def generalised(self, term: str) -> str:
        return self.broader.get(term) or f"{term[: self.stem_length]}*"


def sanitise(
    docs: DataFrame, protection: ProtectionPolicy = ProtectionPolicy()
) -> DataFrame:
    """Return the `doc_id`, redacted `spans` and `sanitised` text of each document.

    A span has a `kind` and code point offsets into the original text. A mention is replaced by its kind in brackets.
    In a document that mentions an entity, every occurrence of a term that is risky for it is `generalised`, or
    `removed` if the generalised form is also risky. Documents without mentions are unchanged.

    Null text is treated as empty. Duplicate rows are preserved, and each counts towards the probabilities. Spans with
    the same start are in detector order. Other columns are ignored, and empty input returns no rows. Worker memory is
    about 20 times the size of the longest text or of a 4 MB slice, whichever is larger.
    """
    texts_df = docs.select("doc_id", to_valid_utf8().alias("text"))
    scanned_df = map_texts(
        texts_df,
        partial(_has_mentions, protection),
        "is_exposed BOOLEAN",
        texts_df.columns,
    )
    exposed_df = stage(
        scanned_df.where("is_exposed").select(
            *texts_df.columns, xxhash64("text").alias("text_key")
        )
    )
    array_cols = ("entities", "terms", "fragments", "covered")
    schema = ", ".join(f"{name} ARRAY<STRING>" for name in array_cols)
    extracted_df = stage(
        map_texts(
            exposed_df,
            partial(_extract_entities_and_terms, protection),
            schema,
            ["text_key"],
        )
        .groupBy("text_key")
        .agg(
            *(first(name).alias(name) for name in array_cols),
            count("*").alias("copies"),
        )
    )
    documents = texts_df.count()
    pairs_df = stage(
        _find_candidate_pairs(texts_df, extracted_df, documents, protection)
    )
    risky_df = stage(_find_risky_terms(pairs_df, documents, protection))
    risky_by_text = salted_join(
        pairs_df, risky_df, ["entity", "term"], how="left_semi"
    ).groupBy("text_key")
    flagged_df = salted_join(
        exposed_df,
        stage(risky_by_text.agg(collect_set("term").alias("risky"))),
        "text_key",
        how="left",
    )
    sanitised_df = map_texts(
        flagged_df,
        partial(_sanitise_batch, protection),
        f"spans {_SPANS_TYPE}, sanitised STRING",
        also_reads=["risky"],
    )
    unchanged_df = scanned_df.where("NOT is_exposed").selectExpr(
        "doc_id", f"CAST(array() AS {_SPANS_TYPE})", "text"
    )
    return sanitised_df.union(unchanged_df)


def _find_candidate_pairs(
    texts_df: DataFrame,
    extracted_df: DataFrame,
    documents: int,
    protection: ProtectionPolicy,
) -> DataFrame:
    """Return each text's candidate (`entity`, `term`) pairs with document frequencies `with_entity` and `with_term`.

    A pair cannot occur in more documents than its entity. So among N documents, a term can only be risky if it occurs
    in fewer than with_entity * (N / with_entity) ^ (1 - max_disclosure), and more frequent terms can be safely pruned.
    """
    max_doc_freq = ceil(
        col("with_entity")
        * F.pow(documents / col("with_entity"), 1 - protection.max_disclosure)
    )
    entities_df, metrics = stage_measured(
        _count_entity_documents(extracted_df).withColumn("reach", max_doc_freq),
        widest=F.max("reach"),
    )
    text_terms_df = extracted_df.selectExpr(
        "text_key", "copies", "explode(terms) AS term"
    )
    # Count terms across the corpus without detecting mentions, then adjust to count only words outside mentions.
    counts_df = (
        _count_term_documents(texts_df, text_terms_df, protection)
        .union(extracted_df.selectExpr("explode(fragments)", "copies"))
        .union(extracted_df.selectExpr("explode(covered)", "-copies"))
    )
    doc_freqs_df = counts_df.groupBy("term").agg(F.sum("documents").alias("with_term"))
    rare_terms_df = stage(
        doc_freqs_df.where(col("with_term").between(1, metrics["widest"] or 0))
    )
    terms_df = stage(
        salted_join(
            stage(_prefilter_by_bitmap(text_terms_df, rare_terms_df)),
            rare_terms_df,
            "term",
        )
    )
    entity_counts_df = entities_df.groupBy("text_key").count()
    dense_keys_df, n_dense = stage_with_count(
        entity_counts_df.where(col("count") > _DENSE_TEXT_ENTITY_THRESHOLD).select(
            "text_key"
        )
    )
    return (
        _find_pairs_with_dense_texts(dense_keys_df, entities_df, terms_df)
        if n_dense
        else _join_entities_to_terms(entities_df, terms_df)
    )


def _join_entities_to_terms(entities_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    return (
        join_many_to_many(entities_df, terms_df, "text_key")
        .where("with_term <= reach")
        .drop("reach")
    )


def _find_pairs_with_dense_texts(
    dense_keys_df: DataFrame, entities_df: DataFrame, terms_df: DataFrame
) -> DataFrame:
    """Return pairs that flag the same terms as the full join, avoiding the entity-term cross product in dense texts.

    A pair that co-occurs in a sparse text is looked up in the dense texts containing its term. All other pairs co-occur
    only in dense texts, where a rarer entity gives higher disclosure and a lower p-value. Entities that share the same
    dense texts are therefore represented by the rarest one, under a separate key that is counted only in those texts.
    """

    def split_by_density(df: DataFrame) -> list[DataFrame]:
        return [
            stage(salted_join(df, dense_keys_df, "text_key", how=how))
            for how in ("left_anti", "left_semi")
        ]

    (sparse_entities_df, dense_entities_df), (sparse_terms_df, dense_terms_df) = (
        split_by_density(entities_df),
        split_by_density(terms_df),
    )
    sparse_pairs_df = stage(
        _join_entities_to_terms(sparse_entities_df, sparse_terms_df)
    )
    probe_df = join_many_to_many(
        stage(sparse_pairs_df.select("entity", "term").distinct()),
        dense_terms_df,
        "term",
    )
    dense_matches_df = salted_join(
        stage(probe_df), dense_entities_df.drop("reach"), ["text_key", "entity"]
    )

    signatures_df = dense_entities_df.groupBy("entity", "with_entity").agg(
        bit_xor("text_key").alias("keys")
    )
    rarest_df = signatures_df.groupBy("keys").agg(
        expr("min(struct(with_entity, entity)).entity AS entity")
    )
    representatives_df = salted_join(
        dense_entities_df, rarest_df, "entity", how="left_semi"
    )
    representatives_df = stage(
        representatives_df.withColumn("entity", concat(lit("\0"), "entity"))
    )
    return union_all(
        sparse_pairs_df,
        dense_matches_df,
        _join_entities_to_terms(representatives_df, dense_terms_df),
    )


def _count_entity_documents(extracted_df: DataFrame) -> DataFrame:
    """Return one row per text and `entity`, with the entity's document frequency as `with_entity`.

    Entities that occur in exactly the same texts have the same risky terms, so they are deduplicated to one
    representative. The names in a contact list, for example, are paired with one entity rather than every address.
    """
    mentions_df = extracted_df.selectExpr(
        "text_key", "copies", "explode(entities) AS entity"
    )
    counts_df = mentions_df.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), bit_xor("text_key").alias("keys")
    )
    representatives_df = stage(
        counts_df.groupBy("with_entity", "keys")
        .agg(F.min("entity").alias("entity"))
        .drop("keys")
    )
    return salted_join(mentions_df.drop("copies"), representatives_df, "entity")


def _find_risky_terms(
    pairs_df: DataFrame, documents: int, protection: ProtectionPolicy
) -> DataFrame:
    """Return the statistically significant (`entity`, `term`) pairs that exceed the disclosure threshold."""

    def filter_significant(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                batch[name].to_pylist()
                for name in ("with_entity", "with_term", "with_both")
            )
            p_values = np.fromiter(
                map(cache(partial(_cooccurrence_p_value, documents)), *counts), float
            )
            yield batch.filter(p_values <= protection.significance).select(
                ["entity", "term"]
            )

    counts_df = pairs_df.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.sum("copies").alias("with_both")
    )
    information_content = log(documents / col("with_entity"))
    mutual_information = information_content + log(col("with_both") / col("with_term"))
    disclosure = try_divide(mutual_information, information_content)
    return counts_df.where(disclosure > protection.max_disclosure).mapInArrow(
        filter_significant, "entity STRING, term STRING"
    )


def _cooccurrence_p_value(
    documents: int, with_entity: int, with_term: int, with_both: int
) -> float:
    """Return the probability that an independent entity and term co-occur in at least `with_both` documents."""

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    without_entity = documents - with_entity
    log_denominator = log_choose(documents, with_term)
    overlaps = range(
        max(with_both, with_term - without_entity), min(with_entity, with_term) + 1
    )
    log_numerators = (
        log_choose(with_entity, k) + log_choose(without_entity, with_term - k)
        for k in overlaps
    )
    return min(
        1.0,
        sum(
            math.exp(log_numerator - log_denominator)
            for log_numerator in log_numerators
        ),
    )


def _count_term_documents(
    texts_df: DataFrame, terms_df: DataFrame, protection: ProtectionPolicy
) -> DataFrame:
    """Count the `documents` containing each `term` or generalised form, as partial counts per corpus slice.

    The result covers the terms in `terms_df`, plus any false positives from the bitmap filter.
    """

    def deduplicate(values: np.ndarray) -> np.ndarray:
        values = np.sort(values)
        return values[run_starts(values)]

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _COUNT_SLICE_BYTES):
            words = Words.of(
                Packed.of(batch["text"]).ascii_lower(), ASCII_NON_ALPHANUMERIC
            )
            word_ids, terms = words.numbered()
            generalised = pa.array(
                map(protection.generalised, terms.to_numpy(zero_copy_only=False)),
                pa.string(),
            )
            forms = pa.concat_arrays([terms, generalised]).dictionary_encode()
            doc_indices, term_ids = np.divmod(
                deduplicate(sizes_to_run_ids(words.counts) << 32 | word_ids), 1 << 32
            )
            doc_form_keys = (
                doc_indices << 32 | forms.indices.to_numpy().reshape(2, -1)[:, term_ids]
            )
            counts = np.bincount(deduplicate(doc_form_keys.ravel()) & 0xFFFFFFFF)
            yield pa.record_batch({"term": forms.dictionary, "documents": counts})

    counts_df = texts_df.select("text").mapInArrow(
        count_documents, "term STRING, documents BIGINT"
    )
    return _prefilter_by_bitmap(counts_df, terms_df)


def _prefilter_by_bitmap(df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Keep the rows whose `term` is in `terms_df`, using a fixed-size broadcast bitmap to avoid shuffling `df`.

    Hash collisions can cause false positives.
    """
    word_index = expr(
        f"pmod(shiftright(xxhash64(term), 6), {_BITMAP_FILTER_WORDS}) AS word"
    )
    bit_index = "int(xxhash64(term) & 63)"
    bitmap_df = stage(
        terms_df.groupBy(word_index).agg(
            expr(f"bit_or(shiftleft(1L, {bit_index})) AS bits")
        )
    )
    joined_df = df.select("*", word_index).join(broadcast(bitmap_df), "word")
    return joined_df.where(f"getbit(bits, {bit_index}) = 1").select(df.columns)


def _detect_mentions(
    texts: pa.Array, detectors: Sequence[Detector]
) -> Iterator[list[Mention]]:
    """Yield the mentions in each text. A detector runs only on texts that match its hint regex."""
    hint_masks = [
        pc.match_substring_regex(texts, detector.hint).to_pylist()
        for detector in detectors
    ]
    for text, *hint_matches in zip(texts, *hint_masks):
        yield (
            find_mentions(text.as_py(), list(compress(detectors, hint_matches)))
            if any(hint_matches)
            else []
        )


def _has_mentions(protection: ProtectionPolicy, texts: pa.Array) -> list[list[bool]]:
    return [list(map(bool, _detect_mentions(texts, protection.detectors)))]


def _find_words_outside_mentions(
    text: str, mentions: list[Mention]
) -> Iterator[re.Match]:
    """Yield a match for each lower-cased word outside the mention spans."""
    lower_text, cursor = text.translate(_LOWER), 0
    for mention in mentions:
        yield from _WORD.finditer(lower_text, cursor, mention.start)
        cursor = max(cursor, mention.end)
    yield from _WORD.finditer(lower_text, cursor)


def _extract_entities_and_terms(
    protection: ProtectionPolicy, texts: pa.Array
) -> list[tuple]:
    """Extract each text's entities, its terms outside mentions, and the terms added and lost by removing mentions."""

    def add_generalised_forms(words: Iterable[str]) -> set[str]:
        return {
            form for word in set(words) for form in (word, protection.generalised(word))
        }

    rows = []
    for text, mentions in zip(
        texts.to_pylist(), _detect_mentions(texts, protection.detectors)
    ):
        raw_terms = add_generalised_forms(_WORD.findall(text.translate(_LOWER)))
        terms = add_generalised_forms(
            word[0] for word in _find_words_outside_mentions(text, mentions)
        )
        entities = {mention.entity for mention in mentions}
        rows.append(
            [
                sorted(values)
                for values in (entities, terms, terms - raw_terms, raw_terms - terms)
            ]
        )
    return list(zip(*rows))


def _sanitise_text(
    text: str, mentions: list[Mention], risky: set[str], protection: ProtectionPolicy
) -> tuple[list, str]:
    edits = [
        (mention.kind, mention.start, mention.end, f"[{mention.kind.upper()}]")
        for mention in mentions
    ]
    for word in _find_words_outside_mentions(text, mentions) if risky else ():
        if word[0] in risky:
            generalised = protection.generalised(word[0])
            edits.append(
                ("removed", *word.span(), "")
                if generalised in risky
                else ("generalised", *word.span(), generalised)
            )
    edits.sort(key=lambda edit: edit[1])
    parts, cursor = [], 0
    for _, start, end, replacement in edits:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return [edit[:3] for edit in edits], "".join([*parts, text[cursor:]])


def _sanitise_batch(
    protection: ProtectionPolicy, texts: pa.Array, risky: pa.Array
) -> list[tuple]:
    rows = zip(
        texts.to_pylist(),
        _detect_mentions(texts, protection.detectors),
        risky.to_pylist(),
    )
    return list(
        zip(
            *(
                _sanitise_text(text, mentions, set(terms or ()), protection)
                for text, mentions, terms in rows
            )
        )
    )
