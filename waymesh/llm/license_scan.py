"""License detection using conditional compression.

A block of text compresses better when the compression dictionary contains the license it quotes. Each template is
used as a raw zstandard dictionary and ranked by the bytes it saves. Candidates are then verified with a word-level
diff against the block. Finally, the sentence around each match is checked for negations and restrictions.
"""

import math
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh64_digest

from waymesh.llm.license_templates import (
    CUES,
    DECISIVE_WORDS,
    NEGATIONS,
    NON_COMMERCIAL,
    RESTRICTIONS,
    SPDX_TAG,
    TEMPLATES,
    Template,
)
from waymesh.llm.texts import map_texts

_FINDINGS_SCHEMA = """licenses ARRAY<STRUCT<license: STRING, verdict: STRING, start: INT, end: INT, saving: DOUBLE,
    missing: ARRAY<STRING>, added: ARRAY<STRING>>>"""
_WORD = re.compile(
    r"[0-9]++(?:\.[0-9]++)*+|(?<=[0-9])\+|[^\W\d_]+?(?=v[0-9])|[^\W\d_]++"
)
_LINE = re.compile(".*")
_TAG_WORDS = _WORD.findall(SPDX_TAG.lower())
# A line break only ends a sentence before a blank line or a capital letter, so wrapped comments are not split.
_SENTENCE_END = re.compile(r"[.!?;](?!\S)|\n(?=[^\w\n]*+[\nA-Z])")
_CLAUSE_END = re.compile(r"(?i),|\b(?:and|but)\b")
_NEGATION = re.compile(rf"(?i)\b(?:{NEGATIONS})\b")
_RESTRICTION = re.compile(rf"(?i)\b(?:({NON_COMMERCIAL})|{RESTRICTIONS})\b")
_IDENTIFIER_SUFFIX = re.compile(r"(?i)(?<!licen[cs]e)-(\w+)")
_CODE_BYTES = 5
# A match must be longer than one word.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "min_match": _CODE_BYTES + 1,
    "hash_log": 12,
    "chain_log": 12,
}


class _Finding(NamedTuple):
    """A template match over the word range `[start, end)`, with its differences from the template."""

    license: str
    verdict: str
    start: int
    end: int
    saving: float
    missing: list[str]
    added: list[str]

    def merit(self) -> tuple:
        n_matched = self.end - self.start - len(self.added)
        return (
            n_matched - len(self.missing) - len(self.added),
            self.verdict != "altered",
            self.saving,
        )


def _tokenize(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the words of `text` and their spans, normalised so that "v2", "2.0" and "version 2" are equal.

    On an SPDX tag line, OR and AND are replaced with the tag, so every identifier in an expression follows a tag.
    """
    words, spans, tag_line_end = [], [], 0
    for match in _WORD.finditer(text):
        word = match[0].lower().replace("licenc", "licens").removesuffix(".0")
        if word in ("v", "version"):
            continue
        tokens = (
            _TAG_WORDS
            if match.start() < tag_line_end and word in ("or", "and")
            else [word]
        )
        words += tokens
        spans += [match.span()] * len(tokens)
        if match.start() >= tag_line_end and words[-len(_TAG_WORDS) :] == _TAG_WORDS:
            tag_line_end = _LINE.match(text, match.end()).end()
    return words, spans


class _CompiledTemplate:
    """A template prepared as a compression dictionary for scoring and as a word list for diffing."""

    def __init__(self, template: Template):
        self.license, (self.words, _) = template.license, _tokenize(template.text)
        # Years and clause numbers may differ, but numbers in the license identifier are its version and must match.
        self._version = {
            word for word in _tokenize(template.license)[0] if word[0].isdigit()
        }
        content = _encode_words(self.words)
        self._compress = _build_compressor(content)
        self._own_saving = max(
            len(_build_compressor()(content)) - len(self._compress(content)), 1
        )

    def saving(self, content: bytes, baseline_size: int) -> float:
        """Return the bytes saved on `content` as a fraction of the bytes saved on the template itself."""
        return (baseline_size - len(self._compress(content))) / self._own_saving

    def compare(
        self, block: list[str], saving: float, min_coverage: float
    ) -> _Finding | None:
        """Diff the template and `block` around their longest match. Return None if coverage is below `min_coverage`."""
        size = len(self.words)
        matcher = SequenceMatcher(None, self.words, block, autojunk=False)
        anchor = matcher.find_longest_match()
        margin = 1 + size // 4
        offset = max(anchor.b - anchor.a - margin, 0)
        matcher.set_seq2(block[offset : anchor.b - anchor.a + size + margin])
        matches = [
            (a, offset + b, length)
            for a, b, length in matcher.get_matching_blocks()
            if length
        ]
        if not matches or sum(length for *_, length in matches) < min_coverage * size:
            return None
        matched_template_idx = {
            a + i for a, _, length in matches for i in range(length)
        }
        matched_block_idx = {b + i for _, b, length in matches for i in range(length)}
        start = min(matched_block_idx)
        end = max(matched_block_idx) + 1
        missing = [
            word for i, word in enumerate(self.words) if i not in matched_template_idx
        ]
        added = [block[i] for i in range(start, end) if i not in matched_block_idx]
        changed_words = {*missing, *added}
        is_altered = (
            self._version.intersection(missing) or changed_words & DECISIVE_WORDS
        )
        verdict = "altered" if is_altered else "reworded" if changed_words else "exact"
        return _Finding(
            self.license, verdict, start, end, round(saving, 4), missing, added
        )


def _build_compressor(dict_content: bytes = bytes(16)) -> Callable[[bytes], bytes]:
    """Return a compress function with `dict_content` as its raw dictionary. The all-zero default is the baseline."""
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode words as fixed-width hashes, so that savings come from shared phrases rather than common letters.

    Zero padding allows the last words to be matched and keeps the input compressible.
    """
    return b"".join(
        xxh64_digest(word.encode())[:_CODE_BYTES] for word in words
    ) + bytes(32 + len(words))


class _Scanner:
    """Scans for templates of similar length, sizing blocks to that length to limit savings from chance matches."""

    def __init__(
        self,
        templates: Sequence[Template],
        cues: str,
        min_saving: float,
        min_coverage: float,
    ):
        self._wordings = list(map(_CompiledTemplate, templates))
        self._cue = re.compile(cues)
        self._min_saving = min_saving
        self._min_coverage = min_coverage
        self._compress = _build_compressor()
        self._longest = self._reach = 1
        for template in self._wordings:
            boundaries = [-1, *self._cue_places(template.words), len(template.words)]
            self._longest = max(self._longest, 2 * len(template.words))
            self._reach = max(
                self._reach, *(2 * (b - a) for a, b in pairwise(boundaries))
            )

    def _cue_places(self, words: list[str]) -> list[int]:
        return [i for i, word in enumerate(words) if self._cue.match(word)]

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield word ranges around cue words. Long ranges are split with enough overlap to fit any template."""
        intervals: list[list[int]] = []
        for pos in self._cue_places(words):
            if not intervals or pos - self._reach > intervals[-1][1]:
                intervals.append([max(pos - self._reach, 0), pos])
            intervals[-1][1] = min(pos + self._reach, len(words))
        for lo, hi in intervals:
            for start in range(lo, max(hi - self._longest, lo + 1), self._longest):
                yield start, min(start + 2 * self._longest, hi)

    def _winners(self, block: list[str]) -> list[tuple[float, _CompiledTemplate]]:
        """Return the `(saving, template)` pairs that meet the minimum saving on `block`, highest first."""
        content = _encode_words(block)
        baseline_size = len(self._compress(content))
        savings = (
            (template.saving(content, baseline_size), template)
            for template in self._wordings
        )
        return sorted(
            (pair for pair in savings if pair[0] >= self._min_saving),
            key=lambda pair: -pair[0],
        )

    def findings(self, words: list[str]) -> Iterator[_Finding]:
        """Yield the best finding in each block, then search the remaining words on either side of it."""
        blocks = list(self._blocks(words))
        while blocks:
            start, end = blocks.pop()
            block = words[start:end]
            candidates = self._winners(block) if self._cue_places(block) else []
            matches = (
                template.compare(block, saving, self._min_coverage)
                for saving, template in candidates
            )
            if best := max(filter(None, matches), key=_Finding.merit, default=None):
                yield best._replace(start=start + best.start, end=start + best.end)
                blocks += [(start, start + best.start), (start + best.end, end)]


def _scan(text: str, scanners: Sequence[_Scanner]) -> list[_Finding]:
    """Return findings in text order with code point offsets, keeping the highest-ranked one where they overlap."""
    words, spans = _tokenize(text)
    findings = (finding for scanner in scanners for finding in scanner.findings(words))
    covered, selected = bytearray(len(words)), []
    for finding in sorted(findings, key=_Finding.merit, reverse=True):
        if not any(covered[finding.start : finding.end]):
            covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
            selected.append(
                finding._replace(
                    start=spans[finding.start][0], end=spans[finding.end - 1][1]
                )
            )
    selected.sort(key=lambda finding: finding.start)
    sentence_ends = (
        (match.start() for match in _SENTENCE_END.finditer(text)) if selected else ()
    )
    bounds = sorted({0, len(text), *sentence_ends})
    results = []
    for finding, next_start in zip(
        selected, [*(finding.start for finding in selected[1:]), len(text)]
    ):
        start = max(
            bounds[bisect(bounds, finding.start) - 1], results[-1].end if results else 0
        )
        results.append(
            _apply_qualifiers(
                text,
                finding,
                start,
                min(bounds[bisect(bounds, finding.end - 1)], next_start),
            )
        )
    return results


def _apply_qualifiers(text: str, finding: _Finding, start: int, end: int) -> _Finding:
    """Mark `finding` as altered if `text[start:end]` negates or restricts it, appending the qualifiers to `added`."""
    clauses = _CLAUSE_END.split(text[start : finding.start])
    # A negation still applies across a parenthetical between commas: "is not, however, licensed under".
    before_parenthetical = clauses[-3].split()[-2:] if len(clauses) > 2 else []
    qualifiers = _NEGATION.findall(" ".join([*before_parenthetical, clauses[-1]]))
    if not finding.license.startswith("LicenseRef-"):
        restrictions = _RESTRICTION.finditer(text, finding.end, end)
        qualifiers += [
            match[0]
            for match in restrictions
            if not (match[1] and "-NC" in finding.license)
        ]
    if suffix := _IDENTIFIER_SUFFIX.match(text, finding.end):
        qualifiers.append(suffix[1])
    added = " ".join(qualifiers).lower().split()
    return (
        finding._replace(verdict="altered", added=finding.added + added)
        if added
        else finding
    )


def _build_scanners(
    templates: Sequence[Template], cues: str, min_saving: float, min_coverage: float
) -> list[_Scanner]:
    length_buckets = defaultdict(list)
    for template in templates:
        words, _ = _tokenize(template.text)
        if not any(re.match(cues, word) for word in words):
            raise ValueError(
                f"a template of {template.license} holds no cue, so it would never be found"
            )
        length_buckets[math.ceil(math.log(len(words), 4))].append(template)
    return [
        _Scanner(bucket, cues, min_saving, min_coverage)
        for bucket in length_buckets.values()
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: str = CUES,
    min_saving: float = 0.25,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return each row's `doc_id` and the `licenses` detected in its text, in order of appearance.

    Candidate blocks are taken around every word whose prefix matches `cues`. A template is diffed against a block if
    its compression saving, relative to the saving on the template itself, is at least `min_saving`. The match is
    confirmed if the fraction of template words matched is at least `min_coverage`.

    Each finding has a `license`, `start` and `end` offsets in code points, the compression `saving`, the words
    `missing` and `added` relative to the template, and a `verdict` of `exact`, `reworded` or `altered`. `altered`
    means the text resembles the license without granting it: a decisive word or the version differs, or the sentence
    negates or restricts it. Case and punctuation are ignored.

    Ties are broken by template order. Null or empty text has no findings. Every input row, including duplicates,
    produces one output row, and other columns are ignored. Worker memory is about 40 times the byte size of the
    longest text it processes.
    """
    scanner_args = (templates, cues, min_saving, min_coverage)
    scanners = []
    _build_scanners(*scanner_args)

    def scan_batch(texts: pa.Array) -> list[list]:
        # Compressors cannot be pickled, so each task builds its own on first use.
        scanners[:] = scanners or _build_scanners(*scanner_args)
        cue_mask = pc.match_substring_regex(texts, cues, ignore_case=True).to_pylist()
        return [
            [
                _scan(text.as_py(), scanners) if has_cue else []
                for text, has_cue in zip(texts, cue_mask)
            ]
        ]

    return map_texts(docs, scan_batch, _FINDINGS_SCHEMA)
