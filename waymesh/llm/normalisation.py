"""SentencePiece normalisation with byte-level alignment to the source text."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waymesh.functions.ragged import concat_ranges
from waymesh.llm.texts import UTF8_CONTINUATION_BYTES, Packed

SPACE_MARK = "▁"

_SPACE = ord(" ")


class AlignedTexts(NamedTuple):
    """Normalised texts, with the source offset of each byte and the source end offset of each text."""

    texts: Packed
    origins: np.ndarray
    ends: np.ndarray


class CharacterMap:
    """A compiled character map: a double-array trie over source bytes, followed by NUL-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._value = units & 0x7FFFFFFF
        self._has_leaf = (units & 0x100) > 0
        self._offset = units >> 10 << ((units & 0x200) >> 6)
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)

    @cached_property
    def longest_rule(self) -> int:
        """The maximum number of source bytes a rule matches, which is the depth of the trie."""
        nodes = self._offset[:1]
        depth = -1
        labels = np.arange(1, 256)
        while len(nodes):
            children = nodes[:, None] ^ labels
            children = children[self._label[children] == labels]
            nodes = np.unique(children ^ self._offset[children])
            depth = depth + 1
        return depth

    def _longest_prefixes(
        self, texts: Packed, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length (0 if none) and replacement offset per start, in one vectorised traversal."""
        match_lengths, replacement_offsets = np.zeros((2, len(starts)), np.int64)
        remaining_bytes = (
            np.repeat(texts.offsets[1:], texts.count_per_string(starts)) - starts
        )
        active = np.arange(len(starts))
        node = np.full(len(starts), self._offset[0])
        depth = 0
        while len(active):
            byte = texts.data[starts[active] + depth]
            is_match = self._label[node ^ byte] == byte
            active = active[is_match]
            child = (node ^ byte)[is_match]
            depth = depth + 1
            node = child ^ self._offset[child]
            has_leaf = self._has_leaf[child]
            match_lengths[active[has_leaf]], replacement_offsets[active[has_leaf]] = (
                depth,
                self._value[node[has_leaf]],
            )
            active, node = (
                active[remaining_bytes[active] > depth],
                node[remaining_bytes[active] > depth],
            )
        return match_lengths, replacement_offsets

    def apply(
        self, texts: Packed, char_offsets: np.ndarray, char_widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mapped bytes and output size per character, attributing a rule's output to its first character."""
        match_lengths, replacement_offsets = self._longest_prefixes(texts, char_offsets)
        terminators = np.flatnonzero(self._replacements == 0)
        sizes = np.where(
            match_lengths > 0,
            terminators[np.searchsorted(terminators, replacement_offsets)]
            - replacement_offsets,
            char_widths,
        )
        multi_char_matches = np.flatnonzero(match_lengths > char_widths)
        previous_end = 0
        for start, end in zip(
            multi_char_matches,
            np.searchsorted(
                char_offsets,
                char_offsets[multi_char_matches] + match_lengths[multi_char_matches],
            ),
        ):
            if start >= previous_end:
                sizes[start + 1 : end], previous_end = 0, end
        read_offsets = np.where(
            match_lengths > 0, len(texts.raw) + replacement_offsets, char_offsets
        )
        return (
            np.r_[texts.data, self._replacements][concat_ranges(read_offsets, sizes)],
            sizes,
        )


@dataclass(frozen=True)
class Normaliser:
    """Maps characters, optionally removes extra spaces and adds a space prefix, and escapes spaces as `SPACE_MARK`."""

    character_map: CharacterMap | None
    squeezes_spaces: bool
    adds_prefix: bool

    @property
    def lookahead(self) -> int:
        """The number of trailing source bytes that may normalise differently if more input follows."""
        return self.character_map.longest_rule if self.character_map else 0

    def __call__(self, source: Packed, continues: bool = False) -> AlignedTexts:
        """Normalise `source`. With `continues`, each text follows a non-space, so start-of-text handling is skipped."""
        char_offsets = np.flatnonzero(~source.among(UTF8_CONTINUATION_BYTES))
        data = source.data
        sizes = np.diff(char_offsets, append=len(source.raw))
        if self.character_map:
            data, sizes = self.character_map.apply(source, char_offsets, sizes)
        origins = np.repeat(char_offsets, sizes)
        if self.squeezes_spaces:
            keep_mask = ~_find_extra_spaces(
                data, origins, source.offsets[: 0 if continues else None]
            )
            data = data[keep_mask]
            origins = origins[keep_mask]
        if self.adds_prefix and not continues:
            data, origins = _add_space_prefix(data, origins, source.offsets)
        mark_bytes = SPACE_MARK.encode()
        origins = np.repeat(origins, np.where(data == _SPACE, len(mark_bytes), 1))
        escaped = Packed(
            data.tobytes().replace(b" ", mark_bytes),
            np.searchsorted(origins, source.offsets),
        )
        aligned = AlignedTexts(escaped, origins, source.offsets[1:])
        return _trim_trailing_spaces(aligned) if self.squeezes_spaces else aligned


def _find_extra_spaces(
    data: np.ndarray, origins: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of leading spaces and spaces that continue a run started by a different source character."""
    is_space = data == _SPACE
    run_start = np.maximum.accumulate(
        np.where(is_space & np.r_[False, is_space[:-1]], 0, np.arange(len(data)))
    )
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[np.searchsorted(origins, text_offsets)] = True
    return is_space & ((origins[run_start] != origins) | is_text_start[run_start])


def _add_space_prefix(
    data: np.ndarray, origins: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend a space to each text with a non-empty source. The space spans no source bytes."""
    boundaries = np.searchsorted(origins, text_offsets)
    non_empty_ids = np.flatnonzero(np.diff(text_offsets))
    starts = boundaries[non_empty_ids]
    prefix_origins = text_offsets[non_empty_ids]
    has_bytes = starts < boundaries[non_empty_ids + 1]
    prefix_origins[has_bytes] = origins[starts[has_bytes]]
    return np.insert(data, starts, _SPACE), np.insert(origins, starts, prefix_origins)


def _trim_trailing_spaces(aligned: AlignedTexts) -> AlignedTexts:
    """Trim trailing space marks, moving each text's end to the source offset of its first trimmed mark."""
    texts, origins, ends = aligned
    trimmed = Packed.of(
        pc.utf8_rtrim(texts.array().cast(pa.large_string()), SPACE_MARK)
    )
    sizes = np.diff(trimmed.offsets)
    trim_offsets = texts.offsets[:-1] + sizes
    ends = np.where(
        trim_offsets < texts.offsets[1:], np.r_[origins, 0][trim_offsets], ends
    )
    return AlignedTexts(
        trimmed, origins[concat_ranges(texts.offsets[:-1], sizes)], ends
    )
