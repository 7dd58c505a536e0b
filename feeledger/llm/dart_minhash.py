"""Weighted shingle sets and their DartMinHash signatures.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020. Each element seeds its own
pseudorandom points ("darts") in a weight-by-rank plane. A dart hits a set if it lies below the
element's weight in that set. The probability that two sets share their lowest-ranked dart equals
their weighted Jaccard similarity. For a signature of length ``k``, finding these darts costs one
step per element plus ``k log k``, rather than the product of the two.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feeledger.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64, ranges, run_offsets
from feeledger.llm.words import NOT_SPACE, Words

# The dart count per region (one unit of weight by one of rank) is Poisson-distributed with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])

_MATRIX_COLUMNS = 2048


def sublinear_tf(occurrences: np.ndarray) -> np.ndarray:
    """Weight a shingle occurring ``n`` times by ``1 + ln(n)``, so repetition does not dominate."""
    return (occurrences > 0) + np.log(np.maximum(occurrences, 1))


def hash_shingles(texts: pa.Array, shingle_size: int) -> Ragged:
    """Hash lowercased word n-grams. A text under ``shingle_size`` words is a single shingle."""
    words = Words.of(pc.utf8_lower(texts), NOT_SPACE).hashes()
    counts = np.maximum(words.lengths - shingle_size + 1, np.minimum(words.lengths, 1))
    starts = ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        word = words.values.take(starts + offset, mode="clip")
        hashes = hashes * GOLDEN_RATIO_64 + word * (starts + offset < ends)
    shingles = Ragged.of_lengths(mix64(hashes), counts)
    for row in shingles:
        row.sort()
    return shingles


@dataclass(frozen=True)
class _Strips:
    """Element weights split into strips of height at most 1."""

    rows: np.ndarray
    seeds: np.ndarray
    heights: np.ndarray

    @classmethod
    def of(cls, shingles: Ragged) -> "_Strips":
        rows = shingles.rows
        offsets = run_offsets(rows, shingles.values)
        weights = sublinear_tf(np.diff(offsets))
        counts = np.ceil(weights).astype(np.int64)
        starts = np.repeat(offsets[:-1], counts)
        levels = ranges(0, counts)
        seeds = mix64(shingles.values[starts] + levels.astype(np.uint64))
        return cls(
            rows[starts], seeds, np.minimum(np.repeat(weights, counts) - levels, 1)
        )

    def darts(
        self, rank_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, rank and hash of each dart that hits a set below its rank limit."""
        region_counts = np.ceil(rank_limits).astype(np.int64)[self.rows]
        strips = np.repeat(np.arange(len(region_counts)), region_counts)
        base_ranks = ranges(0, region_counts)
        regions = mix64(self.seeds[strips] + base_ranks.astype(np.uint64))
        counts = np.searchsorted(_POISSON_CDF, _hash_to_uniform(regions))
        strips = np.repeat(strips, counts)
        darts = mix64(np.repeat(regions, counts) + ranges(0, counts).astype(np.uint64))
        ranks = np.repeat(base_ranks, counts) + _hash_to_uniform(darts)
        darts = mix64(darts)
        rows = self.rows[strips]
        hits = np.flatnonzero(
            (ranks < rank_limits[rows])
            & (_hash_to_uniform(darts) < self.heights[strips])
        )
        return rows[hits], ranks[hits], mix64(darts[hits])


def compute_signatures(shingles: Ragged, num_hashes: int) -> np.ndarray:
    """Compute the minimum dart rank per set and signature position (infinity for empty sets)."""
    strips = _Strips.of(shingles)
    total_weights = np.bincount(strips.rows, strips.heights, len(shingles))
    min_ranks = np.full((len(shingles), num_hashes), np.inf)
    expected_darts = num_hashes * (math.log(num_hashes) + 2)
    pending = total_weights > 0
    while pending.any():
        rows, ranks, darts = strips.darts(
            pending * expected_darts / np.maximum(total_weights, 1)
        )
        flat_indices = rows * num_hashes + (darts % np.uint64(num_hashes)).astype(
            np.int64
        )
        np.minimum.at(min_ranks.reshape(-1), flat_indices, ranks)
        pending &= np.isinf(min_ranks).any(axis=1)
        expected_darts *= 2
    return min_ranks


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive signature values. Different bands never share a key."""
    banded = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = mix64(np.arange(num_bands))
    for offset in range(banded.shape[2]):
        keys = mix64(keys ^ banded[:, :, offset])
    return keys.view(np.int64)


def hash_occurrences(shingles: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash and an incremental weight for the n-th occurrence of each shingle.

    The weighted intersection of two sets is then the sum over their shared occurrences.
    """
    nth = ranges(1, np.diff(run_offsets(shingles.rows, shingles.values)))
    return shingles.values + mix64(nth), sublinear_tf(nth) - sublinear_tf(nth - 1)


def weighted_jaccard(shingles: Ragged, query_rows: np.ndarray) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of each query row to every set.

    All sets must be non-empty.
    """
    rows = shingles.rows
    hashes, weights = hash_occurrences(shingles)
    total_weights = np.bincount(rows, weights, len(shingles))
    order = np.argsort(hashes)
    postings = Ragged(order, run_offsets(hashes[order]))
    shared_indices = np.flatnonzero(postings.lengths > 1)
    overlap = np.zeros((len(query_rows), len(shingles)))
    for start in range(0, len(shared_indices), _MATRIX_COLUMNS):
        batch = postings.take(shared_indices[start : start + _MATRIX_COLUMNS])
        incidence = np.zeros((len(shingles), len(batch)))
        incidence[rows[batch.values], batch.rows] = 1
        overlap += (
            incidence[query_rows] * weights[batch.values[batch.offsets[:-1]]]
        ) @ incidence.T
    overlap[np.arange(len(query_rows)), query_rows] = total_weights[query_rows]
    return overlap / (total_weights[query_rows, None] + total_weights - overlap)


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53
