"""Tests that tokenizers match their reference libraries and token files round-trip their input."""

import tracemalloc
from collections import Counter
from importlib.resources import files
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from waymesh.llm import chunks
from waymesh.llm.byte_bpe import ByteBpe
from waymesh.llm.chunks import resolve_tokenizer_path
from waymesh.llm.grammar import compress
from waymesh.llm.jobs import PIECE_MODEL_FILE


def test_rejects_tokenizer_incompatible_with_chunking():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(resolve_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 70_000]), max_size=60),
    st.integers(1, 20),
    st.integers(0, 99),
)
def test_grammar_expands_any_range_to_original_ids(pattern, repeats, start):
    ids = np.array(pattern * repeats, np.int32)
    grammar = compress(ids)
    assert grammar.expand().tolist() == ids.tolist()
    assert (
        grammar.expand(start, start + 37).tolist() == ids[start : start + 37].tolist()
    )


def test_repeated_sequences_compress_to_nested_rules():
    grammar = compress(np.r_[np.tile(np.arange(50), 400), np.full(5000, 7)])
    assert (
        len(grammar.sequence) + len(grammar.left) < 150 and grammar.lengths.max() > 1000
    )


def test_compresses_duplicate_passages_in_mostly_unique_input():
    unique = np.arange(1000, 101_000)
    passage = np.arange(500)
    ids = np.concatenate([np.r_[part, passage] for part in np.split(unique, 4)])
    grammar = compress(ids)
    assert len(grammar.sequence) == len(unique) + 4 and np.array_equal(
        grammar.expand(), ids
    )


@pytest.mark.parametrize("symbols", [2, 30, 300])
def test_compression_replaces_all_frequent_pairs(symbols):
    ids = np.random.default_rng(symbols).integers(symbols, size=50_000)
    grammar = compress(ids)
    pair_counts = Counter()
    last_position = {}
    for position, pair in enumerate(pairwise(grammar.sequence.tolist())):
        if last_position.get(pair) != position - 1:
            pair_counts[pair], last_position[pair] = pair_counts[pair] + 1, position
    assert max(pair_counts.values()) < 4 and np.array_equal(grammar.expand(), ids)


def write_modified_model(
    tmp_path, character_map, remove_extra_whitespaces, add_dummy_prefix
):
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(resolve_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
    )
    spec = model.normalizer_spec
    spec.remove_extra_whitespaces, spec.add_dummy_prefix = (
        remove_extra_whitespaces,
        add_dummy_prefix,
    )
    if character_map:
        spec.precompiled_charsmap = (
            files("sentencepiece") / "package_data" / f"{character_map}.bin"
        ).read_bytes()
    (path := tmp_path / "changed.model").write_bytes(model.SerializeToString())
    return str(path)
