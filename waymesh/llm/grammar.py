"""Re-Pair grammar compression of id sequences (Larsson and Moffat, 1999), with random access."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waymesh.functions.ragged import sizes_to_offsets

# A rule takes three integers to store, and each use of it saves one.
_MIN_PAIR_COUNT = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Grammar(NamedTuple):
    """A compressed `sequence` of symbols and its production rules.

    Symbols below `terminals` are literal ids. The rest are nonterminals that expand to their rule's `left` and
    `right` symbols. `lengths` holds the number of ids that each rule expands to.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in `[start, stop)`, expanding only the symbols that overlap that range."""
        symbol_lengths = np.r_[np.ones(self.terminals, np.int32), self.lengths]
        offsets = sizes_to_offsets(symbol_lengths[self.sequence])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.zeros(0, np.int32)
        lo = np.searchsorted(offsets, start, "right") - 1
        hi = np.searchsorted(offsets, stop)
        ids = np.empty(offsets[hi] - offsets[lo], np.int32)
        symbols = self.sequence[lo:hi]
        positions = offsets[lo:hi] - offsets[lo]
        while len(symbols):
            ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[nonterminal_idx] - np.intp(self.terminals)
            positions = positions[nonterminal_idx]
            left = self.left[rules]
            symbols = np.r_[left, self.right[rules]]
            positions = np.r_[positions, positions + symbol_lengths[left]]
        return ids[start - offsets[lo] : stop - offsets[lo]]


def compress(ids: np.ndarray) -> Grammar:
    """Iteratively replace frequent pairs with new symbols until no further rule would save space.

    Re-Pair replaces the most frequent pair first, so an occurrence is only blocked by an overlapping occurrence of a
    more frequent pair. Each pass can therefore replace all occurrences that outrank both neighbours in one batch.
    Pairs of existing symbols never become more frequent, so a pass only recounts positions that were frequent or
    have changed.
    """
    n_ids = len(ids)
    terminals = int(ids.max(initial=0)) + 1
    sequence = ids.astype(np.int32)
    keep_mask = np.ones(n_ids, bool)
    prev_pos = np.arange(-1, n_ids, dtype=np.int32)
    next_pos = np.arange(1, n_ids + 1, dtype=np.int32)
    rules = np.zeros(0, np.int64)
    lengths = np.ones(terminals, np.int32)
    positions = np.arange(n_ids - 1)
    while len(positions):
        right_pos = next_pos.take(positions).astype(np.intp)
        pairs = pa.array(
            sequence.take(positions).astype(np.int64) << 32 | sequence.take(right_pos)
        ).dictionary_encode()
        pair_ids = pairs.indices.to_numpy().astype(np.intp)
        is_frequent, selected = _select_frequent_pairs(
            pair_ids, right_pos[:-1] == positions[1:]
        )
        is_rule = (
            np.bincount(pair_ids[selected], minlength=len(pairs.dictionary))
            >= _MIN_PAIR_COUNT
        )
        replaced = selected.compress(is_rule[pair_ids[selected]])
        heads = positions[replaced]
        tails = right_pos[replaced]
        sequence[heads], keep_mask[tails] = (len(lengths) - 1 + np.cumsum(is_rule))[
            pair_ids[replaced]
        ], False
        next_pos[heads] = successors = next_pos[tails]
        prev_pos[successors] = heads
        new_rules = pairs.dictionary.to_numpy()[is_rule]
        rules = np.r_[rules, new_rules]
        lengths = np.r_[
            lengths, lengths[new_rules >> 32] + lengths[new_rules & 0xFFFFFFFF]
        ]
        positions = np.sort(
            np.r_[
                positions.compress(is_frequent & keep_mask[positions]), prev_pos[heads]
            ],
            kind="stable",
        )
        positions = positions.compress(
            (np.diff(positions, prepend=-1) > 0) & (next_pos[positions] < n_ids)
        )
    left = (rules >> 32).astype(np.int32)
    right = rules.astype(np.int32)
    return Grammar(
        terminals, left, right, lengths[terminals:], sequence.compress(keep_mask)
    )


def _select_frequent_pairs(
    pair_ids: np.ndarray, overlaps_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of frequent pair occurrences and the indices of those that outrank their overlapping neighbours.

    In a run of one repeated symbol, only every other occurrence is counted. Ranks are unique per pair, so the
    top-ranked pair always gets a rule.
    """
    repeat_idx = np.flatnonzero(overlaps_next & (pair_ids[1:] == pair_ids[:-1])) + 1
    run_start = np.maximum.accumulate(
        np.where(np.diff(repeat_idx, prepend=-1) > 1, repeat_idx, 0)
    )
    skipped = repeat_idx[(repeat_idx - run_start) % 2 == 0]
    counts = np.bincount(pair_ids)
    np.subtract.at(counts, pair_ids[skipped], 1)
    pair_ranks = (
        counts << 32 | np.arange(len(counts), dtype=np.uint32) * _HASH_MULTIPLIER
    )
    ranks = np.where(counts >= _MIN_PAIR_COUNT, pair_ranks, 0).take(pair_ids)
    is_frequent = ranks > 0
    ranks[skipped] = 0
    is_local_max = ranks > 0
    is_local_max[1:] &= ~overlaps_next | (ranks[1:] > ranks[:-1])
    is_local_max[:-1] &= ~overlaps_next | (ranks[:-1] > ranks[1:])
    return is_frequent, np.flatnonzero(is_local_max)
