"""Heuristic quality rules, with results stored in a per-document ledger table.

Texts are scanned once. The ledger stores each document's metrics and a bitmask of failed rules, so applying
a new policy or measuring the impact of a rule only requires bitwise operations on a small table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, getbit, lit, when

from waymesh.functions.frames import with_computed
from waymesh.functions.sql import let, quoted
from waymesh.llm.texts import to_valid_utf8


class Rule(NamedTuple):
    """A SQL predicate on document metrics. Its `bit` (0 to 62) must not be reassigned while stored ledgers use it."""

    bit: int
    name: str
    fails_if: str


class Policy(NamedTuple):
    """A versioned set of rules used to reject documents."""

    version: str
    rules: Sequence[Rule]


def rules_to_bitmask(rules: Sequence[Rule]) -> int:
    return sum({1 << rule.bit for rule in rules})


TOO_SHORT = Rule(0, "too_short", "n_words < 50")
REPEATED_PHRASES = Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words")
SYMBOLS = Rule(2, "symbols", "10 * n_symbols > n_words")
WORD_LENGTH = Rule(
    3, "word_length", "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"
)
REPEATED_LINES = Rule(4, "repeated_lines", "2 * n_dup_lines > n_lines")
EXCESSIVE_CAPITALS = Rule(5, "shouting", "2 * n_capitals > word_chars")
FEW_LETTERS = Rule(6, "few_letters", "5 * n_letterless_words > n_words")
BULLETS = Rule(7, "bullets", "10 * n_bullet_lines > 9 * n_lines")
ELLIPSIS_LINES = Rule(8, "trailing_off", "10 * n_ellipsis_lines > 3 * n_lines")

BASE = Policy("v1", (TOO_SHORT, REPEATED_PHRASES))
STANDARD = Policy(
    "v2",
    (
        *BASE.rules,
        SYMBOLS,
        WORD_LENGTH,
        REPEATED_LINES,
        EXCESSIVE_CAPITALS,
        FEW_LETTERS,
    ),
)
PROSE_ONLY = Policy("v3", (*STANDARD.rules, BULLETS, ELLIPSIS_LINES))
POLICIES = (BASE, STANDARD, PROSE_ONLY)
RULES = PROSE_ONLY.rules

_WORD = quoted(r"[^\x20\x09-\x0D]+")


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the `words` covered by a trigram that occurs more than once.

    Trigrams are sorted as 64-bit keys, with the hash in the high bits and the position in the low bits. Only
    trigrams with the same hash are compared as strings.
    """

    def find_duplicates_sql(sorted_array: str, key_template: str) -> str:
        item_key, prev_key, next_key = (
            key_template.format(item)
            for item in ("item", "get(items, at - 1)", "get(items, at + 1)")
        )
        return let(
            "items",
            sorted_array,
            f"filter(items, (item, at) -> {item_key} = {prev_key} OR {item_key} = {next_key})",
        )

    key = "shiftleft(bigint(hash(words[at], words[at + 1], third)), 32) | at"
    sorted_keys = (
        f"sort_array(transform(slice(words, 3, size(words)), (third, at) -> {key}))"
    )
    candidates = f"transform({find_duplicates_sql(sorted_keys, 'shiftright({}, 32)')}, key -> int(key & 2147483647))"
    trigram = "named_struct('phrase', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'start', at)"
    duplicates = find_duplicates_sql(
        f"sort_array(transform({candidates}, at -> {trigram}))", "{}.phrase"
    )
    newly_covered = (
        "transform(starts, (start, at) -> least(3, start - get(starts, at - 1)))"
    )
    return let(
        "starts",
        f"sort_array({duplicates}.start)",
        f"aggregate({newly_covered}, 0, (sum, n) -> sum + n)",
    )


def _measurements_sql() -> str:
    """Build SQL that computes all metrics of `text` as a struct."""

    def count_chars_sql(pattern: str) -> str:
        return f"length(array_join(regexp_extract_all(text, {quoted(pattern)}, 0), ''))"

    def count_matches_sql(items: str, pattern: str) -> str:
        return f"size(filter({items}, item -> item RLIKE {quoted(pattern)}))"

    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": count_chars_sql("[#*$%&|<>]+"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql(),
        "n_lines": "size(lines)",
        "n_capitals": count_chars_sql(r"\p{Lu}+"),
        "n_letterless_words": "size(words) - " + count_matches_sql("words", r"\p{L}"),
        "n_bullet_lines": count_matches_sql("lines", r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": "size(filter(lines, line -> endswith(line, '...') OR endswith(line, '…')))",
    }
    struct_sql = f"named_struct({', '.join(f'{quoted(name)}, bigint({sql})' for name, sql in metrics.items())})"
    with_lines = let(
        "lines", f"filter(split(text, '\\n'), line -> line RLIKE {_WORD})", struct_sql
    )
    return let("words", f"regexp_extract_all(text, {_WORD}, 0)", with_lines)


def write_ledger(
    docs: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write each document's `doc_id`, metrics, `failure_bits` and `evaluated_bits` to a new table and return it.

    Words are delimited by ASCII whitespace, and blank lines are not counted. A null or empty text scores zero on
    every metric and fails `too_short`. Each input row, including duplicates, produces one output row, and other
    columns are ignored. A value exactly at a threshold passes. A task holds one text and its words in memory at a time.
    """
    texts_df = docs.select("doc_id", to_valid_utf8().alias("text"))
    metrics_df = with_computed(texts_df, measured=expr(_measurements_sql())).select(
        "doc_id", "measured.*"
    )
    ledger = add_rules(
        metrics_df.selectExpr("*", "0L AS failure_bits", "0L AS evaluated_bits"), rules
    )
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def add_rules(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate additional rules on the stored metrics without rereading texts. Already evaluated bits are preserved."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("each rule needs a bit of its own from 0 to 62")
    failure_bits_sql = " | ".join(
        ["0L", *(f"if({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in rules)]
    )
    return ledger.withColumns(
        {
            "failure_bits": expr(
                f"failure_bits | (({failure_bits_sql}) & ~evaluated_bits)"
            ),
            "evaluated_bits": expr(f"evaluated_bits | {rules_to_bitmask(rules)}L"),
        }
    )


def _get_failure_bits(rules: Sequence[Rule]) -> Column:
    """Mask `failure_bits` to `rules`. An unevaluated rule fails the query, since it would otherwise count as passed."""
    mask = f"{rules_to_bitmask(rules)}L"
    error_message = (
        "'the ledger lacks a rule of this policy; evaluate it with add_rules'"
    )
    return expr(
        f"if((evaluated_bits & {mask}) = {mask}, failure_bits & {mask}, raise_error({error_message}))"
    )


def passes_policy(policy: Policy) -> Column:
    """Return whether a ledger row passes every rule in the policy. All of the rules must have been evaluated."""
    return _get_failure_bits(policy.rules) == 0


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a `kept` flag, the `policy` version and the comma-separated `failed_rules` to each ledger row."""
    failed_rule_names = (
        when(getbit("failure_bits", lit(rule.bit)) == 1, rule.name)
        for rule in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": passes_policy(policy),
            "policy": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rule_names),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Count, per policy and rule, the failing and kept documents and the documents and words regained without the rule.

    `always_with_bits` marks the other rules that fail whenever this one does, any of which makes it redundant.
    The ledger is pre-aggregated by failure bitmask. An empty ledger returns no rows.
    """
    failure_bits = _get_failure_bits(
        [rule for policy in policies for rule in policy.rules]
    ).alias("failure_bits")
    mask_counts_df = ledger.groupBy(failure_bits).agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules_sql = ", ".join(
        f"({quoted(policy.version)}, {quoted(rule.name)}, {rules_to_bitmask(policy.rules)}L, {1 << rule.bit}L)"
        for policy in policies
        for rule in policy.rules
    )
    exploded_df = mask_counts_df.selectExpr(
        "*",
        f"inline(array({policy_rules_sql})) AS (policy, rule, policy_mask, rule_mask)",
    )
    fails_rule = "(failure_bits & rule_mask) != 0"
    policy_failures = "(failure_bits & policy_mask)"
    return exploded_df.groupBy("policy", "rule").agg(
        expr(f"sum(if({fails_rule}, documents, 0)) AS failing"),
        expr(f"sum(if({policy_failures} = 0, documents, 0)) AS kept"),
        expr(
            f"sum(if({policy_failures} = rule_mask, documents, 0)) AS documents_regained"
        ),
        expr(f"sum(if({policy_failures} = rule_mask, words, 0)) AS words_regained"),
        expr(
            f"coalesce(bit_and(if({fails_rule}, {policy_failures} ^ rule_mask, NULL)), 0) AS always_with_bits"
        ),
    )
