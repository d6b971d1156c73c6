"""Detect credentials by regex pattern or entropy, using only SQL expressions and no shuffle."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from waymesh.functions.frames import with_computed
from waymesh.functions.sql import let, quoted
from waymesh.llm.texts import to_valid_utf8


class SecretPattern(NamedTuple):
    """A regex for a known secret format. A match counts if its capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An entropy threshold for runs of `alphabet` characters.

    A run is high-entropy if any window of `window` characters (at most 255) reaches `min_bits` bits per character.
    """

    alphabet: str
    window: int
    min_bits: float

    @classmethod
    def of(
        cls, alphabet: str, window: int = 20, max_miss_rate: float = 0.01
    ) -> "CharacterClass":
        """Create a class with the highest entropy threshold that misses at most `max_miss_rate` of random windows."""
        histogram = Counter()
        for counts in _integer_partitions(window, window):
            entropy = (
                math.log2(window)
                - sum(count * math.log2(count) for count in counts) / window
            )
            symmetry_factor = math.prod(
                map(math.factorial, [*counts, *Counter(counts).values()])
            )
            histogram[round(entropy, 9)] += (
                math.perm(len(alphabet), len(counts))
                * math.factorial(window)
                // symmetry_factor
            )
        entropies = sorted(histogram)
        max_misses = max_miss_rate * histogram.total()
        cumulative_counts = accumulate(histogram[entropy] for entropy in entropies)
        return cls(
            alphabet,
            window,
            next(
                entropy
                for entropy, count in zip(entropies, cumulative_counts)
                if count > max_misses
            ),
        )

    @property
    def pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}+"


def _integer_partitions(total: int, max_part: int) -> Iterator[tuple[int, ...]]:
    """Yield each integer partition of `total` as non-increasing parts no larger than `max_part`."""
    if total == 0:
        yield ()
    for first in range(1, min(total, max_part) + 1):
        yield from (
            (first, *rest) for rest in _integer_partitions(total - first, first)
        )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
# Ordered from narrowest to widest: hexadecimal, base32 and base36 in either case, base64. Random hexadecimal and
# base64 windows have about 3.35 and 4.05 bits per character respectively; ordinary words rarely reach 3.6.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, 20, 3.0),
    *(
        CharacterClass.of(f"{letters}234567")
        for letters in (ascii_uppercase, ascii_lowercase)
    ),
    *(
        CharacterClass.of(f"{letters}{digits}")
        for letters in (ascii_uppercase, ascii_lowercase)
    ),
    CharacterClass(f"{ascii_letters}{digits}+/_-", 20, 3.75),
)
# Known high-entropy false positives: integrity hashes, example keys, placeholder segments of a path or name,
# numbers, words and paths, constants and UUIDs.
ALLOW_LIST = (
    "^sha(?:256|384|512)-.*",
    "^.*[A-Za-z0-9]EXAMPLE(?:KEY)?$",
    "(?i)(?:^|[/_-])[a-z0-9+]*?(?:example|placeholder|changeme|abcdefgh|01234567)[a-z0-9+]*+",
    "^[/_-]?[0-9]++$",
    "^(?:[A-Z]?[a-z]{2,}+|[-_/][0-9]*+)++$",
    "^[A-Z_-]++$",
    "(?i)^[/_-]?[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
)
ENTROPY_KIND = "entropy"


def _prefix_scan_sql(values: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan of an array, doubling the stride on each pass instead of appending."""
    combined = combine_template.format(
        "total", "coalesce(get(totals, at - shiftleft(1, level)), 0)"
    )
    scan_step = f"(totals, level) -> transform(totals, (total, at) -> {combined})"
    return let(
        "items",
        values,
        f"aggregate(sequence(0, int(log2(size(items)))), items, {scan_step})",
    )


def _matches_sql(pattern: str) -> str:
    """Build SQL for the `value`, `start` and `end` of each match in `body`. Offsets come from gap and match lengths."""
    gaps = f"slice(split(body, {quoted(pattern)}), 1, size(found))"
    end_offsets = _prefix_scan_sql(
        f"zip_with({gaps}, found, (gap, value) -> length(gap) + length(value))",
        "{} + {}",
    )
    match_struct = (
        "named_struct('value', value, 'start', stop - length(value), 'end', stop)"
    )
    matches = f"if(size(found) = 0, array(), zip_with(found, {end_offsets}, (value, stop) -> {match_struct}))"
    return let("found", f"regexp_extract_all(body, {quoted(pattern)}, 0)", matches)


def peak_entropy_sql(candidate: str, char_class: CharacterClass) -> str:
    """Build SQL for the maximum Shannon entropy, in bits per character, over sliding windows of a candidate string.

    The entropy of a window of w characters is log w - sum(n log n) / w over its character counts n. Each step changes
    two counts by one, so the sum is updated incrementally from a lookup table of deltas. Counts are stored as the
    character codes of a string, which unlike an array can be updated at a single position. The window is initialised
    with a padding symbol that is evicted as the candidate's characters enter.
    """
    window = char_class.window
    pad_code = len(char_class.alphabet) + 1
    n_log_n = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = f"array({', '.join(f'{after - before}D' for before, after in pairwise(n_log_n))})"

    def get_count_sql(counts: str, code: str) -> str:
        return f"ascii(substr({counts}, {code}, 1))"

    def update_count_sql(counts: str, code: str, delta: int) -> str:
        return f"overlay({counts} PLACING char({get_count_sql(counts, code)} + {delta}) FROM {code} FOR 1)"

    transitions = f"""transform(codes, (code, at) -> named_struct(
        'enters', code, 'leaves', coalesce(get(codes, at - {window}), {pad_code}), 'is_full', at >= {window - 1}))"""
    next_sum = f"state.weight + {deltas}[{get_count_sql('rest', 'move.enters')}] - {deltas}[{get_count_sql('rest', 'move.leaves')}]"
    next_state = f"""named_struct('counts', {update_count_sql('rest', 'move.enters', 1)}, 'weight', weight,
        'lightest', if(move.is_full, least(state.lightest, weight), state.lightest))"""
    step = let(
        "rest",
        update_count_sql("state.counts", "move.leaves", -1),
        let("weight", next_sum, next_state),
    )
    initial_state = f"""named_struct('counts', lpad(char({window}), {pad_code}, char(0)),
        'weight', {n_log_n[window]}D, 'lightest', {n_log_n[window]}D)"""
    final_state = f"aggregate({transitions}, {initial_state}, (state, move) -> {step})"
    codes = f"transform(split({candidate}, ''), symbol -> instr({quoted(char_class.alphabet)}, symbol))"
    return let("codes", codes, f"log2({window}) - {final_state}.lightest / {window}")


def _spans_sql(kind: str, rank: int, pattern: str, condition: str) -> str:
    span = f"named_struct('start', hit.start, 'rank', {rank}, 'end', hit.end, 'kind', {quoted(kind)})"
    return (
        f"transform(filter({_matches_sql(pattern)}, hit -> {condition}), hit -> {span})"
    )


def scan_secrets(
    docs: DataFrame,
    secret_patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and each text's `secrets`, as spans of `kind`, `start` and `end` in code points.

    Every match of a secret pattern produces a span. A character class run produces an `entropy` span if it still has
    a high-entropy window after `allow_list` matches are removed. Allow-list patterns are applied in order, with `^`
    and `$` anchored to each remaining segment. A run is evaluated against the first class that it matches. Spans are
    sorted by start, with ties broken by the order of `secret_patterns` and entropy spans last.

    A null or empty text has no secrets. Each input row, including duplicates, produces one output row. Other columns
    are ignored. A task holds one text in memory at a time, using about 10 times its size plus 100 bytes per character
    of its longest run.
    """
    span_exprs, filtered_value = [], "hit.value"
    for pattern in allow_list:
        filtered_value = (
            f"regexp_replace({filtered_value}, {quoted(f'(?m){pattern}')}, '\\n')"
        )
    for rule in secret_patterns:
        length = (
            f"length(regexp_extract(hit.value, {quoted(rule.pattern)}, {rule.group}))"
        )
        span_exprs.append(
            _spans_sql(
                rule.kind,
                len(span_exprs),
                rule.pattern,
                f"{length} >= {rule.min_length}",
            )
        )
    for index, char_class in enumerate(char_classes):
        conditions = [
            f"hit.value NOT RLIKE {quoted(f'^{prior_class.pattern}$')}"
            for prior_class in char_classes[:index]
        ]
        is_high_entropy = f"round({peak_entropy_sql('piece', char_class)}, 9) >= {char_class.min_bits}"
        segments = (
            f"regexp_extract_all({filtered_value}, {quoted(char_class.pattern)}, 0)"
        )
        conditions.append(f"exists({segments}, piece -> {is_high_entropy})")
        span_exprs.append(
            _spans_sql(
                ENTROPY_KIND,
                len(span_exprs),
                char_class.pattern,
                " AND ".join(conditions),
            )
        )
    spans = f"transform(sort_array(concat({', '.join(span_exprs)})), span -> struct(span.kind, span.start, span.end))"
    passthrough_cols = [name for name in keep if name.lower() != "secrets"]
    texts_df = docs.select(
        struct(*passthrough_cols).alias("kept"), to_valid_utf8().alias("body")
    )
    return with_computed(texts_df, secrets=expr(spans)).select("kept.*", "secrets")


def redact_secrets(marker: str = "[SECRET]") -> Column:
    """Return `text` with each group of overlapping or adjacent `secrets` replaced by a single `marker`.

    The text is sliced as UTF-32, whose fixed width allows constant-time access by code point offset.
    """

    def substring_sql(start: str, end: str) -> str:
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    prev_end = "coalesce(get(reach, at - 1), 0)"
    segment = f"if(at = 0 OR span.start > {prev_end}, concat({substring_sql(prev_end, 'span.start')}, {quoted(marker)}), '')"
    suffix = substring_sql("element_at(reach, -1)", "int(length(wide) / 4)")
    joined = (
        f"concat(array_join(transform(secrets, (span, at) -> {segment}), ''), {suffix})"
    )
    redacted = let("reach", _prefix_scan_sql("secrets.end", "greatest({}, {})"), joined)
    return expr(
        f"""if(size(secrets) = 0, text, {let("wide", "encode(make_valid_utf8(text), 'UTF-32')", redacted)})"""
    )
