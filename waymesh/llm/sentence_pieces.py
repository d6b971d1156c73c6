"""SentencePiece tokenisation with byte offsets that map each piece back to the original text."""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from waymesh.functions.ragged import sizes_to_offsets
from waymesh.llm.chunks import TOKEN_ID_DTYPE, ChunkCache, pack_byte_pairs
from waymesh.llm.normalisation import SPACE_MARK, AlignedTexts, CharacterMap, Normaliser
from waymesh.llm.texts import (
    UTF8_CONTINUATION_BYTES,
    SLICE_BYTES,
    Packed,
    broadcast,
    map_texts,
)


class PieceModel:
    """A BPE model with byte fallback. This class normalises texts, and sentencepiece applies BPE merges to the chunks.

    Texts longer than `slice_bytes` are encoded and decoded in slices, split only where the result is unaffected.
    """

    def __init__(self, path: str, slice_bytes: int = SLICE_BYTES):
        model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        spec = model.normalizer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback:
            raise ValueError(f"{path} is not a BPE model with byte fallback")
        if trainer.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError(f"{path} does not mark the spaces before words")
        if spec.precompiled_charsmap and any(
            piece.type == piece.USER_DEFINED for piece in model.pieces
        ):
            raise ValueError(
                f"{path} exempts user-defined symbols from its character map"
            )
        self._decoder = SentencePieceProcessor(model_proto=model.SerializeToString())
        character_map = (
            CharacterMap(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else None
        )
        self._normaliser = Normaliser(
            character_map, spec.remove_extra_whitespaces, spec.add_dummy_prefix
        )
        (
            spec.precompiled_charsmap,
            spec.remove_extra_whitespaces,
            spec.add_dummy_prefix,
        ) = (b"", False, False)
        self._merger = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._memo = ChunkCache()

        piece_bytes = [
            b"?" if piece.type == piece.BYTE else piece.piece.encode()
            for piece in model.pieces
        ]
        self._widths = np.array(list(map(len, piece_bytes)))
        # A merge cannot cross the boundary between two characters that are never adjacent in any piece.
        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[:, list(UTF8_CONTINUATION_BYTES)] = False
        for pair in set(chain.from_iterable(map(pairwise, piece_bytes))):
            self._never_joined[pair] = False

        # Decoding needs no earlier context after a normal non-whitespace piece, unless the model has a denormaliser.
        is_visible = [
            piece.type == piece.NORMAL and bool(piece.piece.strip(SPACE_MARK))
            for piece in model.pieces
        ]
        self._ends_slice = np.array(is_visible) & (
            not model.denormalizer_spec.precompiled_charsmap
        )
        self._slice_bytes = slice_bytes

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids, ending with EOS, and the source byte offsets of the token boundaries."""
        source = Packed.of(texts)
        if len(texts) == 1 and len(source.raw) > self._slice_bytes:
            return self._encode_long(source.raw)
        aligned = self._normaliser(source)
        ids, row_offsets, starts = self._pieces(aligned)
        text_starts = source.offsets[:-1]
        row_indices = np.arange(len(row_offsets))
        starts = (starts - np.repeat(text_starts, np.diff(row_offsets))).astype(
            np.int32
        )
        offsets = np.insert(
            starts,
            np.repeat(row_offsets[1:], 2),
            np.repeat(aligned.ends - text_starts, 2),
        )
        return (
            pa.ListArray.from_arrays(
                row_offsets + row_indices,
                np.insert(ids, row_offsets[1:], self._decoder.eos_id()),
            ),
            pa.ListArray.from_arrays(row_offsets + 2 * row_indices, offsets),
        )

    def decode(self, ids: pa.Array) -> list[str]:
        return [
            "".join(self._decoded_slices(row.values.to_numpy())) if len(row) else ""
            for row in ids
        ]

    def _may_cut(self, normalised: Packed) -> np.ndarray:
        return self._never_joined.ravel()[pack_byte_pairs(normalised)]

    def _pieces(
        self, aligned: AlignedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, each text's offsets into them, and each token's source byte offset."""
        ids, row_offsets = self._memo.encode(
            aligned.texts, self._may_cut(aligned.texts), self._merge, self._widths
        )
        return (
            ids,
            row_offsets,
            aligned.origins[sizes_to_offsets(self._widths[ids])[:-1]],
        )

    def _encode_long(self, text: bytes) -> tuple[pa.Array, pa.Array]:
        ids, offsets = [], []
        for aligned in self._normalised_slices(text):
            slice_ids, _, starts = self._pieces(aligned)
            ids.append(slice_ids)
            offsets.append(starts.astype(np.int32))
        ids = np.concatenate([*ids, [self._decoder.eos_id()]], dtype=TOKEN_ID_DTYPE)
        offsets = np.concatenate([*offsets, aligned.ends, aligned.ends], dtype=np.int32)
        return pa.ListArray.from_arrays([0, len(ids)], ids), pa.ListArray.from_arrays(
            [0, len(offsets)], offsets
        )

    def _normalised_slices(self, text: bytes) -> Iterator[AlignedTexts]:
        """Yield consecutive slices of the normalised text, doubling the window when it has no safe split point."""
        start, window_size = 0, self._slice_bytes
        while True:
            stop = min(start + window_size, len(text))
            while stop < len(text) and text[stop] in UTF8_CONTINUATION_BYTES:
                stop += 1
            window = Packed(text[start:stop], np.array([0, stop - start]))
            normalised, origins, ends = self._normaliser(window, continues=start > 0)
            if stop == len(text):
                yield AlignedTexts(normalised, start + origins, start + ends)
                return
            if split_at := self._last_cut(
                normalised, origins, stop - start - self._normaliser.lookahead
            ):
                yield AlignedTexts(
                    Packed(normalised.raw[:split_at], np.array([0, split_at])),
                    start + origins[:split_at],
                    start + ends,
                )
                start = start + int(origins[split_at])
                window_size = self._slice_bytes
            else:
                window_size *= 2

    def _last_cut(
        self, normalised: Packed, origins: np.ndarray, source_limit: int
    ) -> int:
        """Return the last safe split point whose source byte offset is below `source_limit`, or 0 if there is none.

        A split point is safe if no piece or normalisation rule spans it and it does not follow a space.
        """
        space_mark = SPACE_MARK.encode()
        can_split = (
            self._may_cut(normalised)
            & (np.diff(origins) > 0)
            & (origins[1:] < source_limit)
        )
        can_split &= np.frombuffer(
            normalised.raw.replace(space_mark, b" " * len(space_mark)), np.uint8
        )[:-1] != ord(" ")
        return int(np.flatnonzero(can_split).max(initial=-1)) + 1

    def _decoded_slices(self, ids: np.ndarray) -> Iterator[str]:
        """Decode `ids` in slices, prepending the previous slice's last piece as context and then stripping its text."""
        start = 0
        prefix = ""
        step = max(self._slice_bytes // TOKEN_ID_DTYPE.itemsize, 1)
        for window_start in range(step, len(ids), step):
            if len(
                split_points := np.flatnonzero(
                    self._ends_slice[ids[window_start : window_start + step]]
                )
            ):
                last = window_start + split_points[0]
                yield self._decoder.decode(ids[start : last + 1].tolist())[
                    len(prefix) :
                ]
                start = last
                prefix = self._decoder.decode([int(ids[last])])
        yield self._decoder.decode(ids[start:].tolist())[len(prefix) :]

    def _merge(self, chunks: pa.Array) -> np.ndarray:
        texts = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        return np.fromiter(
            chain.from_iterable(self._merger.encode(texts, num_threads=1)),
            TOKEN_ID_DTYPE,
        )


def encode_pieces(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, token `ids` (the sentencepiece library's output plus EOS) and byte `offsets`.

    Piece i covers the UTF-8 bytes from `offsets[i]` up to `offsets[i + 1]` of the original text. If several pieces
    share a source character, it is assigned to the last one and the others have empty spans, as does EOS. With
    `round_trip`, a `decoded` column holds the text decoded from the ids.

    A null or empty text encodes to EOS only. Each input row, including duplicates, produces one output row. Other
    columns are ignored. Worker memory is about 50 MB plus 8 times the size of the longest text. A segment with no
    safe split point, such as one repeated letter, needs 50 times its size.
    """
    model = broadcast(docs.sparkSession, PieceModel(model_path))

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = model.value.encode(texts)
        return [ids, offsets, model.value.decode(ids)] if round_trip else [ids, offsets]

    return map_texts(
        docs,
        encode_batch,
        "ids ARRAY<INT>, offsets ARRAY<INT>"
        + (", decoded STRING" if round_trip else ""),
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `decoded`. Null ids are skipped, and a null array gives an empty string."""
    model = broadcast(encoded_df.sparkSession, PieceModel(model_path))

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(model.value.decode(ids), pa.string()) for ids in batches)

    return encoded_df.select(
        "doc_id", decode_ids(array_compact(coalesce("ids", array()))).alias("decoded")
    )
