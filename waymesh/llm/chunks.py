"""Token id caching, so that each distinct chunk of text is encoded once.

A subword tokenizer never merges across certain boundaries, such as the start of a word. Splitting there produces
chunks that are mostly duplicates, so the tokenizer only runs on those missing from the worker's cache.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waymesh.llm.texts import Packed

TOKEN_ID_DTYPE = np.dtype("<i4")

_MAX_CACHE_BYTES = 48 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_byte_pairs(texts: Packed) -> np.ndarray:
    """Pack each pair of adjacent bytes into a uint16, with the first byte in the high bits."""
    return texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]


class ChunkCache:
    """Cache of token ids by chunk. When full, it evicts the newer half, as chunks first seen later tend to be rarer."""

    def __init__(self) -> None:
        self._chunks = self._ids = pa.array([], pa.large_binary())

    def encode(
        self,
        texts: Packed,
        can_split: np.ndarray,
        tokenize: Callable[[pa.Array], np.ndarray],
        widths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them.

        `can_split` marks, for each byte after the first, whether a chunk may start there. `tokenize` returns the
        concatenated ids of the given chunks, and `widths` maps each token id to its length in bytes.
        """
        is_boundary = np.r_[True, can_split, True][: len(texts.raw) + 1]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = Packed(texts.raw, boundaries).array().dictionary_encode()

        slots = np.full(len(chunks.dictionary) + 1, -1)
        slots[pc.index_in(self._chunks, chunks.dictionary).fill_null(-1).to_numpy()] = (
            np.arange(len(self._chunks))
        )
        misses = np.flatnonzero(slots[:-1] < 0)
        slots[misses] = len(self._chunks) + np.arange(len(misses))
        if len(misses):
            self._learn(chunks.dictionary.take(misses), tokenize, widths)
        encoded = Packed.of(self._ids.take(slots[chunks.indices.to_numpy()]))

        while self._chunks.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._chunks, self._ids = (
                self._chunks[: len(self._chunks) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return (
            np.frombuffer(encoded.raw, TOKEN_ID_DTYPE),
            encoded.offsets[np.searchsorted(boundaries, texts.offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _learn(
        self,
        chunks: pa.Array,
        tokenize: Callable[[pa.Array], np.ndarray],
        widths: np.ndarray,
    ) -> None:
        ids = tokenize(chunks)
        chunk_offsets = Packed.of(chunks).offsets
        token_offsets = np.r_[0, np.cumsum(widths[ids])]
        if token_offsets[-1] != chunk_offsets[-1]:
            raise ValueError("the tokenizer dropped or added bytes")
        ids_by_chunk = Packed(
            ids.tobytes(),
            TOKEN_ID_DTYPE.itemsize * np.searchsorted(token_offsets, chunk_offsets),
        ).array()
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, chunks]
        ), pa.concat_arrays([self._ids, ids_by_chunk])
