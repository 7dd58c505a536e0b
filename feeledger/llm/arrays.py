"""Flat NumPy representations of string and list columns for vectorized processing in a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at a time, to bound the size of temporary arrays.
SLICE_BYTES = 1 << 20

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_ROUNDS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build a ragged array from flat values and row lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """View a string or binary column as ``dtype`` values. Nulls become empty rows."""
        binary = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __add__(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, self.offsets[-1] + other.offsets[1:]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets.take(indices)
        lengths = self.offsets[1:].take(indices) - starts
        return Ragged.of_lengths(
            self.values.take(ranges(starts, lengths), axis=0), lengths
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array and return match indices in ``queries`` and in that array."""
    if len(sorted_values) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.searchsorted(sorted_values, queries)
    matches = np.flatnonzero(sorted_values.take(positions, mode="clip") == queries)
    return matches, positions[matches]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, factor in _MIX_ROUNDS:
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def to_list_array(
    values: pa.Array | np.ndarray, row_ids: np.ndarray, num_rows: int
) -> pa.Array:
    """Build an Arrow array of ``num_rows`` lists from values and their ascending row indices."""
    offsets = np.searchsorted(row_ids, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine named columns into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, is below ``limit``."""
    offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``limit`` bytes, counting at least 256 per row."""
    return slice_by_size(
        np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 256), limit
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes in ``column``."""
    return (
        batch[rows] for batch in batches for rows in slice_texts(batch[column], limit)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans multiple batches. Input must be sorted by ``key``."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(run_offsets(combined[key].to_numpy())[-2])
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None:
        yield pending
