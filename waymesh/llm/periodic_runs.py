"""Detection of periodic word repetitions, as produced by broken scrapers and text generators.

The *basic factors* of a text are its n-grams of 1, 2, 4, ... words. Prefix doubling gives equal factors the same id,
derived from the ids of their halves (Karp, Miller and Rosenberg, 1972). In a window of twice its length, a factor's
occurrences form an arithmetic progression, so the distance to its next occurrence there is a candidate period.

A factor that covers a full period of a run cannot recur at a shorter distance. All factors along the run therefore give
the same candidate, and merging adjacent factors that agree recovers exactly the run and its minimal period.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waymesh.functions.ragged import sizes_to_offsets, sizes_to_run_ids, run_starts
from waymesh.llm.texts import (
    UTF8_CONTINUATION_BYTES,
    WHITESPACE,
    Packed,
    Words,
    to_list_array,
    map_texts,
)

_RUNS_SCHEMA = "n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"
_CUTS_SCHEMA = (
    "n_dropped BIGINT, cuts ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, text STRING"
)


def find_runs(
    docs: DataFrame,
    min_length: int = 6,
    min_repeats: int = 4,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and each text's `n_words`, `runs` and `collapsed` form, without a shuffle.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal repetition with a minimal `period`. Its
    `length` must be at least `min_length` words and `min_repeats` periods, and `min_repeats` must be at least 3. Runs
    may overlap and are sorted by `start`, then period. The collapsed text omits every word after the first period of
    a run and joins the rest with single spaces.

    A null or empty text has no words or runs. Each input row, including duplicates, gives one output row. Other
    columns are ignored, and empty input gives empty output. A text of n words takes at most log n sorts and about
    150 bytes per word.
    """
    return map_texts(
        docs,
        partial(_find_runs_in_texts, min_length, _validate_min_repeats(min_repeats)),
        _RUNS_SCHEMA,
        keep,
    )


def remove_repetitions(
    docs: DataFrame,
    min_length: int = 6,
    min_repeats: int = 4,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and each `text` without the `n_dropped` words that `find_runs` collapses.

    Each word is removed with its preceding whitespace; everything else, including line breaks, is preserved. `cuts`
    lists the removed code point ranges of the original text, in order and with exclusive ends. See `find_runs` for
    edge cases, other columns and memory use.
    """
    return map_texts(
        docs,
        partial(
            _remove_repetitions_from_texts,
            min_length,
            _validate_min_repeats(min_repeats),
        ),
        _CUTS_SCHEMA,
        keep,
    )


def _validate_min_repeats(min_repeats: int) -> int:
    if min_repeats < 3:
        raise ValueError(f"a run must have at least 3 periods, not {min_repeats}")
    return min_repeats


def _find_successors(
    factor_ids: np.ndarray, min_repeats: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, positions, distances to next occurrence) for factors recurring in a window of twice their length.

    `factor_ids` starts as word ids, which must be disjoint across texts. A run with a period above the current length
    contains each of its factors at least `min_repeats` - 1 times, so rarer factors are pruned before doubling. In
    ordinary prose this quickly eliminates all candidates.
    """
    positions, length = np.arange(len(factor_ids)), 1
    rank_by_position = np.empty(len(factor_ids) + 1, np.int64)
    while len(positions):
        order = np.argsort(factor_ids, kind="stable")
        counts = np.diff(run_starts(factor_ids[order]), append=len(order))
        ranks = sizes_to_run_ids(counts)
        occurrences = positions[order]
        distances = np.zeros(len(order), np.int64)
        distances[order[:-1]] = np.diff(occurrences) * (ranks[1:] == ranks[:-1])
        in_window = (distances > 0) & (distances <= length)
        yield length, positions[in_window], distances[in_window]

        rank_by_position.fill(-1)
        rank_by_position[occurrences] = np.where(
            counts[ranks] >= min_repeats - 1, ranks, -1
        )
        left = rank_by_position[positions]
        right = rank_by_position[positions + length]
        has_both_halves = (left >= 0) & (right >= 0)
        positions = positions[has_both_halves]
        factor_ids = (left << 32 | right)[has_both_halves]
        length = 2 * length


def _merge_adjacent_factors(
    length: int, positions: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Merge adjacent factors with the same recurrence distance into (start, period, end) rows."""
    continues_span = (np.diff(positions) == 1) & (np.diff(distances) == 0)
    is_first = np.r_[True, ~continues_span][: len(positions)]
    is_last = np.r_[~continues_span, True][: len(positions)]
    return np.column_stack(
        [
            positions[is_first],
            distances[is_first],
            (positions + distances)[is_last] + length,
        ]
    )


def _runs(
    words: Words, text_ids: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, periods and ends of all runs, with words indexed consecutively across texts."""
    runs = [np.empty((0, 3), np.int64)]
    for candidates in _find_successors(
        text_ids << 32 | words.numbered()[0], min_repeats
    ):
        spans = _merge_adjacent_factors(*candidates)
        start, period, end = spans.T
        runs.append(spans[end - start >= np.maximum(min_length, min_repeats * period)])
    # Deduplicate, since a long run is detected again at every factor length that fits in it.
    return np.unique(np.concatenate(runs), axis=0).T


def _mask_outside_ranges(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true at positions outside all the ranges."""
    start_counts, end_counts = (
        np.bincount(boundaries, minlength=size + 1) for boundaries in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] == 0


def _find_runs_in_texts(
    min_length: int, min_repeats: int, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    words = Words.of(Packed.of(texts), WHITESPACE)
    text_ids = sizes_to_run_ids(words.counts)
    start, period, end = _runs(words, text_ids, min_length, min_repeats)
    run_text_ids = text_ids[start]
    fields = {
        "start": start - sizes_to_offsets(words.counts)[run_text_ids],
        "length": end - start,
        "period": period,
    }
    runs = to_list_array(
        pa.StructArray.from_arrays(fields.values(), fields),
        np.bincount(run_text_ids, minlength=len(texts)),
    )

    is_kept = _mask_outside_ranges(start + period, end, len(text_ids))
    kept_words = words.packed.array().filter(is_kept).cast(pa.string())
    return (
        words.counts,
        runs,
        pc.binary_join(
            to_list_array(
                kept_words, np.bincount(text_ids[is_kept], minlength=len(texts))
            ),
            " ",
        ),
    )


def _remove_repetitions_from_texts(
    min_length: int, min_repeats: int, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    source = Packed.of(texts)
    words = Words.of(source, WHITESPACE)
    text_ids = sizes_to_run_ids(words.counts)
    start, period, end = _runs(words, text_ids, min_length, min_repeats)
    is_kept = _mask_outside_ranges(start + period, end, len(text_ids))

    # Each cut spans from the end of a kept word to the end of a dropped one. A text's first word is never dropped.
    transitions = np.flatnonzero(np.diff(is_kept, append=True))
    byte_boundaries = (
        np.flatnonzero(~source.among(WHITESPACE))[
            words.packed.offsets[transitions + 1] - 1
        ]
        + 1
    )
    boundary_text_ids = text_ids[transitions]
    char_offsets = np.flatnonzero(~source.among(UTF8_CONTINUATION_BYTES))
    char_boundaries = (
        np.searchsorted(char_offsets, byte_boundaries)
        - np.searchsorted(char_offsets, source.offsets)[boundary_text_ids]
    )
    n_cuts = np.bincount(boundary_text_ids[::2], minlength=len(texts))
    cuts = to_list_array(
        pa.StructArray.from_arrays(
            [char_boundaries[::2], char_boundaries[1::2]], ["start", "end"]
        ),
        n_cuts,
    )

    span_sizes = np.diff(byte_boundaries, prepend=0, append=len(source.raw))
    is_byte_kept = np.repeat(np.arange(len(span_sizes)) % 2 == 0, span_sizes)
    cleaned = Packed(
        source.data[is_byte_kept].tobytes(),
        source.offsets - sizes_to_offsets(span_sizes[1::2])[sizes_to_offsets(n_cuts)],
    )
    return (
        np.bincount(text_ids[~is_kept], minlength=len(texts)),
        cuts,
        cleaned.array().cast(pa.string()),
    )
