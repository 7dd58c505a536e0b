"""Vectorized tokenization and word hashing for text columns."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feeledger.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    ranges,
)


def _byte_class(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


# Lookup tables of the bytes that count as word characters. Both include all non-ASCII bytes.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, word_bytes: np.ndarray) -> "Words":
        """Tokenize each text into maximal runs of ``word_bytes``. Null text yields no words."""
        texts = Ragged.of_bytes(column)
        in_word = word_bytes.take(texts.values)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return cls(texts.values, starts, sizes, np.searchsorted(starts, texts.offsets))

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Return a 64-bit hash of each word, or of its prefix, grouped by text."""
        sizes = (
            self.sizes if prefix_bytes is None else np.minimum(self.sizes, prefix_bytes)
        )
        return Ragged(hash_spans(self.data, self.starts, sizes), self.offsets)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with one element per word."""
        word_data = self.data[ranges(self.starts, self.sizes)]
        return Ragged.of_lengths(word_data, self.sizes).to_binary()


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    spans = np.repeat(long_spans, tail_counts)
    offsets = ranges(1, tail_counts) * 8
    tail = (
        blocks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[spans] - offsets, 8)]
    )
    tail_hashes = mix64(tail + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes + sizes.astype(np.uint64)
