"""Document fingerprinting using content-defined chunking.

A gear hash of the last 16 bytes determines chunk boundaries, so an insertion only affects nearby
boundaries. Chunk sizes are normalised as in Xia et al., "FastCDC", 2016: the boundary condition is
stricter before the target size and looser after it. A fingerprint is the set of a text's chunk
digests and lengths, and is used to measure the fraction of one text's bytes contained in another.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feeledger.llm.arrays import Ragged, to_struct_array, mix64
from feeledger.llm.corpus import readable, with_computed_columns
from feeledger.llm.words import hash_spans

_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
_GEAR_BITS = 16

# Each chunk is packed into 64 bits: the digest in the high bits and the length in these low bits.
_LENGTH_MASK = np.uint64(0xFFF)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. Only the last chunk of a text may be shorter than ``shortest``."""

    shortest: int = 16
    usual: int = 32
    longest: int = 256

    def __post_init__(self) -> None:
        if (
            not _GEAR_BITS
            <= self.shortest
            <= self.usual
            <= self.longest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"sizes must ascend from {_GEAR_BITS} to at most {_LENGTH_MASK}"
            )

    def edges(self, texts: Ragged) -> np.ndarray:
        """Return the chunk start offsets across all texts, followed by the final end offset."""
        gear = _GEAR_TABLE.take(texts.values)
        for shift in (1, 2, 4, 8):
            gear[shift:] += gear[:-shift] << shift
        threshold = 2**_GEAR_BITS // self.usual
        strict = (gear < threshold // 2).tobytes()
        loose = (gear < threshold * 2).tobytes()

        boundaries = [0]
        for start, end in pairwise(texts.offsets.tolist()):
            while start < end:
                start = (
                    strict.find(1, start + self.shortest - 1, start + self.usual) + 1
                    or loose.find(1, start + self.usual, start + self.longest) + 1
                    or start + self.longest
                )
                boundaries.append(start)
            boundaries[-1] = end
        return np.array(boundaries)

    def fingerprints(self, column: pa.Array) -> list[np.ndarray]:
        """Return the distinct packed chunks of each text in ascending order."""
        texts = Ragged.of_bytes(column)
        boundaries = self.edges(texts)
        lengths = np.diff(boundaries)
        digests = mix64(hash_spans(texts.values, boundaries[:-1], lengths))
        chunks = digests & ~_LENGTH_MASK | lengths.astype(np.uint64)
        return [
            np.unique(row)
            for row in Ragged(chunks, np.searchsorted(boundaries, texts.offsets))
        ]


def containment(fingerprint: np.ndarray, other: np.ndarray) -> float:
    """Return the fraction of a fingerprint's bytes that are in chunks shared with ``other``.

    An empty fingerprint scores 1 if ``other`` is also empty, and 0 otherwise.
    """
    if len(fingerprint) == 0:
        return float(len(other) == 0)
    shared = np.intersect1d(fingerprint, other, assume_unique=True)
    return float((shared & _LENGTH_MASK).sum() / (fingerprint & _LENGTH_MASK).sum())


def with_fingerprints(
    df: DataFrame,
    other_cols: tuple[str, ...] = (),
    config: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add the ``fingerprint`` of each ``text``, with eight big-endian bytes per distinct chunk.

    For each text column ``x`` in ``other_cols``, also add ``x_fingerprint`` and ``near_x``, the
    ``containment`` of ``text`` in ``x``. Null text is treated as empty and has an empty fingerprint.
    All rows are preserved, including duplicates, and existing columns with the output names are
    replaced. Empty input returns no rows.
    """

    def compare_fingerprints(*columns: pa.Array) -> pa.Array:
        texts = pa.concat_arrays(columns).dictionary_encode()
        fingerprints = config.fingerprints(texts.dictionary)
        serialized = pa.array(
            [chunks.astype(">u8").tobytes() for chunks in fingerprints], pa.binary()
        )
        text_indices, *other_indices = texts.indices.to_numpy().reshape(
            len(columns), -1
        )
        fields = {"fingerprint": serialized.take(text_indices)}
        for name, indices in zip(other_cols, other_indices):
            fields[f"{name}_fingerprint"] = serialized.take(indices)
            fields[f"near_{name}"] = [
                containment(fingerprints[a], fingerprints[b])
                for a, b in zip(text_indices, indices)
            ]
        return to_struct_array(**fields)

    extra_fields = "".join(
        f", {name}_fingerprint binary, near_{name} double" for name in other_cols
    )
    return with_computed_columns(
        df,
        compare_fingerprints,
        f"fingerprint binary{extra_fields}",
        *map(readable, ("text", *other_cols)),
    )
