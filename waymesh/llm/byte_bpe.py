"""Byte-level BPE encoding of text batches using the tokenizers library."""

import json
import re
from itertools import chain, pairwise
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waymesh.llm.chunks import TOKEN_ID_DTYPE, ChunkCache, pack_byte_pairs
from waymesh.llm.texts import WHITESPACE, Packed

_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
# Byte-level vocabularies map the bytes that are non-printable in Latin-1 to code points starting at U+0100.
_BYTE_TO_CODE_POINT = {
    byte: 256 + rank
    for rank, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class ByteBpe:
    """Encoder that matches `Tokenizer.encode(text, add_special_tokens=False)` for a plain byte-level BPE file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._memo = ChunkCache()
        config = json.loads(self._tokenizer.to_str())
        if not _encodes_words_independently(config):
            raise ValueError(
                f"{path} is not byte-level BPE with the usual split and no normaliser"
            )
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        widths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        widths |= {token_id: len(content) for token_id, content in added_tokens.items()}
        self._widths = np.array(
            [widths.get(token_id, 0) for token_id in range(max(widths) + 1)]
        )

        # The standard pre-tokenizer splits between printable ASCII and whitespace, between a letter or digit and
        # punctuation, and before the last space preceding a word. Added tokens must not be split.
        alphanumeric = list(f"{ascii_letters}{digits}".encode())
        self._ends_token = np.zeros((256, 256), bool)
        self._ends_token[
            np.ix_([*alphanumeric, *punctuation.encode()], list(WHITESPACE))
        ] = True
        self._ends_token[np.ix_(alphanumeric, list(punctuation.encode()))] = True
        for pair in chain.from_iterable(map(pairwise, added_tokens.values())):
            self._ends_token[pair] = False
        ambiguous_bytes = {
            *_MULTIBYTE_SPACE_LEAD_BYTES,
            *(content[0] for content in added_tokens.values()),
        }
        self._word_starts = bytes(
            byte for byte in range(0x21, 256) if byte not in ambiguous_bytes
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        packed = Packed.of(texts)
        can_split = self._ends_token.ravel()[pack_byte_pairs(packed)]
        can_split[:-1] |= (packed.data[1:-1] == ord(" ")) & packed.among(
            self._word_starts
        )[2:]
        return self._memo.encode(packed, can_split, self._tokenize, self._widths)

    def _tokenize(self, chunks: pa.Array) -> np.ndarray:
        """Encode chunks. Plain words need no splitting and go directly to the BPE model, which is twice as fast."""
        raw, offsets = Packed.of(chunks)
        mapped = raw.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        apply_bpe = self._tokenizer.model.tokenize
        ids = []
        is_plain = pc.match_substring_regex(
            chunks.cast(pa.large_string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        for (start, end), plain in zip(pairwise(offsets.tolist()), is_plain.tolist()):
            if plain:
                ids += [token.id for token in apply_bpe(mapped[start:end])]
            else:
                ids += self._tokenizer.encode(
                    raw[start:end].decode(), add_special_tokens=False
                ).ids
        return np.array(ids, TOKEN_ID_DTYPE)


def _encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer encodes each word independently of its context."""
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    return (
        expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and config["model"]["type"] == "BPE"
        and not any(
            [
                config["normalizer"],
                config["truncation"],
                config["padding"],
                config["model"]["dropout"],
            ]
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s|^\w+$", token["content"])
            for token in config["added_tokens"]
        )
    )
