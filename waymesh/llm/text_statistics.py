"""Writing-style statistics that are independent of a text's language and topic."""

from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from waymesh.functions.ragged import sizes_to_run_ids, run_starts
from waymesh.llm.texts import WHITESPACE, Packed, Words

_BYTE_CLASSES = {
    "capitals": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "pauses": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*<>@\\^_`{|}~",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "length",
    "word_length",
    "line_length",
    "short_words",
    "stutters",
    "commonest_word",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
)
_SHORT_WORD_BYTES = 3


def _count_repeats(
    text_ids: np.ndarray, item_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total repeats and the repeats of its most frequent item, excluding first occurrences."""
    cardinality = item_ids.max(initial=0) + 1
    keys = np.sort(text_ids * cardinality + item_ids)
    starts = run_starts(keys)
    run_text_ids = keys[starts] // cardinality
    repeats = np.diff(starts, append=len(keys)) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    return np.bincount(run_text_ids, repeats, n_texts), max_repeats


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text: log-scaled lengths and otherwise ratios. An empty text is all zeros."""
    packed, n_texts = Packed.of(texts), len(texts)
    words = Words.of(packed, WHITESPACE)
    lines = Words.of(packed, b"\n")
    (word_ids, vocab), text_ids = words.numbered(), sizes_to_run_ids(words.counts)
    word_lengths = np.diff(words.packed.offsets)
    bigram_ends = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
    repeated_words, max_word_repeats = _count_repeats(text_ids, word_ids, n_texts)
    word_totals = {
        "short_words": np.bincount(
            text_ids, word_lengths <= _SHORT_WORD_BYTES, n_texts
        ),
        "stutters": np.bincount(
            text_ids[bigram_ends],
            word_ids[bigram_ends] == word_ids[bigram_ends - 1],
            n_texts,
        ),
        "commonest_word": max_word_repeats,
        "repeated_words": repeated_words,
        "repeated_word_pairs": _count_repeats(
            text_ids[bigram_ends],
            word_ids[bigram_ends - 1] * len(vocab) + word_ids[bigram_ends],
            n_texts,
        )[0],
    }
    n_bytes, n_words, n_lines = np.maximum(
        [np.diff(packed.offsets), words.counts, lines.counts], 1
    )
    columns = {
        **{
            name: packed.count_per_string(np.flatnonzero(packed.among(byte_set)))
            / n_bytes
            for name, byte_set in _BYTE_CLASSES.items()
        },
        **{name: total / n_words for name, total in word_totals.items()},
        "length": np.log1p(words.counts),
        "word_length": np.log1p(np.bincount(text_ids, word_lengths, n_texts) / n_words),
        "line_length": np.log1p(words.counts / n_lines),
        "repeated_lines": _count_repeats(
            sizes_to_run_ids(lines.counts), lines.numbered()[0], n_texts
        )[0]
        / n_lines,
    }
    return np.column_stack([columns[name] for name in STATISTICS])
