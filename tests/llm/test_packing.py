"""Tests for sequence packing: optimal split points and lossless round trips of token IDs."""

import os
from itertools import accumulate, combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feeledger.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from feeledger.llm.subwords import DEFAULT_FILE, CachedEncoder, SubwordTokenizer
from tests.llm.samples import create_documents, generate_text, create_dirty_documents

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's. o', a.. é, 12,5% — é ́ ΟΔΟΣ İ 漢字😀 <|endoftext|>!\x00",
    "x" * 9000,
]


def read_tokenizer_definition(filename=DEFAULT_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_splits_minimize_cost(steps):
    offsets = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(offsets, [0, *(penalty for _, penalty in steps)]))

    def cost(splits):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(splits)
        )

    candidates = (
        inner
        for size in range(len(steps))
        for inner in combinations(offsets[1:-1], size)
    )
    min_cost = min(cost([0, *inner, offsets[-1]]) for inner in candidates)
    assert cost(find_optimal_splits(offsets, list(penalties.values()), 10)) == min_cost


def test_cached_encoder_matches_tokenizer_on_latin1_character_pairs():
    characters = [chr(code) for code in range(0x21, 0x100)]
    texts = [" ".join(first + second for second in characters) for first in characters]
    expected = Tokenizer.from_str(read_tokenizer_definition()).encode_batch(
        texts, add_special_tokens=False
    )
    actual = CachedEncoder(read_tokenizer_definition(), np.uint16).encode(
        pa.array(texts)
    )
    assert [row.tolist() for row in actual] == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("name", [DEFAULT_FILE, "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer_across_batches(name):
    encoder = CachedEncoder(read_tokenizer_definition(name), np.uint16, capacity=50)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    for seed in range(3):
        texts = [*EDGE_CASE_TEXTS, generate_text(seed, 200), "a \x01 b" * (seed == 1)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            row.tolist() for row in encoder.encode(pa.array(["skipped", *texts])[1:])
        ] == expected


def test_pieces_reconstruct_all_documents_in_order(spark):
    texts = [
        *(generate_text(seed, seed * 7 % 900) for seed in range(1, 300)),
        generate_text(0, 30_000),
        None,
        *EDGE_CASE_TEXTS,
    ]
    packed_df = pack_documents(
        create_dirty_documents(spark, texts),
        SubwordTokenizer(),
        PackingConfig(shard_documents=100),
    )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    reconstructed = []
    for _, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        ids = []
        for piece in doc_pieces:
            assert (piece.start, piece.length * 4) == (len(ids), len(piece.ids))
            ids += np.frombuffer(piece.ids, "<u4").tolist()
        assert piece.doc_tokens == len(ids)
        reconstructed.append(ids)
    assert reconstructed == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]

    sequence_bytes = {}
    for piece in pieces:
        assert piece.offset * 4 == len(
            sequence_bytes.setdefault(piece.sequence_id, b"")
        )
        sequence_bytes[piece.sequence_id] += piece.ids
    assert max(map(len, sequence_bytes.values())) <= 2048 * 4
    assert sum(map(len, sequence_bytes.values())) > 0.97 * 2048 * 4 * len(
        sequence_bytes
    )
    for row in assemble_sequences(packed_df).collect():
        unpadded = sequence_bytes[row.sequence_id]
        assert row.ids == (
            unpadded
            if len(unpadded).bit_count() == 1
            else unpadded.ljust(2048 * 4, b"\0")
        )


def test_splits_prefer_document_then_sentence_boundaries(spark):
    sentence = "one two three four. "
    docs = create_documents(spark, [sentence * 20, sentence * 20, sentence * 40])
    packed_df = pack_documents(
        docs, SubwordTokenizer(), PackingConfig(capacity=128)
    ).orderBy("doc_id", "start")
    assert [(row.doc_id, row.length) for row in packed_df.collect()] == [
        (0, 101),
        (1, 101),
        (2, 125),
        (2, 76),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(create_documents(spark, []), SubwordTokenizer()).collect() == []
    )
