"""Suffix sorting using polynomial hashes.

Prefix hashes give the hash of any substring in constant time, so a binary search finds the longest
common prefix (LCP) of two suffixes, and the next byte determines their order. A vectorised merge
sort applies this comparison to many buckets at once. The output is verified against the raw bytes
and the sort is retried with another base if a hash collision corrupted it, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np

from feeledger.llm.arrays import mix64, ranges, run_offsets

# Compute anchors for this many windows at a time, so a position fits in the low bits of a hash.
_CHUNK_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


def hash_bases() -> Iterator[int]:
    """Return an infinite, deterministic sequence of odd 64-bit hash bases."""
    return (int(mix64(np.array([attempt]))[0]) | 1 for attempt in count())


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of all prefixes of a byte array."""

    def __init__(self, data: np.ndarray, base: int | None = None) -> None:
        base = next(hash_bases()) if base is None else base
        self.data = data
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.full(len(data), base, np.uint64).cumprod() * data, out=self._sums[1:]
        )
        self._inverse_powers = np.full(
            len(data), pow(base, -1, 1 << 64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return position-independent hashes of the given substrings."""
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]

    def of_all(self, length: int) -> np.ndarray:
        """Return the rolling hash of every substring of ``length`` bytes, in order."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverse_powers[: len(sums)]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, capped at ``depth`` bytes."""
        lengths = np.full(len(left), depth)
        unequal = np.flatnonzero(self.of(left, depth) != self.of(right, depth))
        left = left[unequal]
        right = right[unequal]
        lcp = np.zeros(len(unequal), np.int64)
        for bit in reversed(range(depth.bit_length())):
            probe = np.minimum(lcp + (1 << bit), depth)
            lcp = np.where(self.of(left, probe) == self.of(right, probe), probe, lcp)
        lengths[unequal] = lcp
        return lengths

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether left <= right for each suffix pair, comparing the first ``depth`` bytes."""
        offsets = np.minimum(self.common_extension(left, right, depth), depth - 1)
        return self.data[left + offsets] <= self.data[right + offsets]


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array, sorting each bucket by the first ``depth`` bytes.

    The LCP array holds the number of leading bytes each suffix shares with its predecessor in the
    same bucket. Every suffix must be at least ``depth`` bytes long.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    bucket_offsets = run_offsets(buckets[bucket_order])
    successors = ranges(bucket_offsets[:-1] + 1, np.diff(bucket_offsets) - 1)
    for base in bases or hash_bases():
        hashes = PrefixHashes(data, base)
        order = _merge_sort(hashes, suffixes[bucket_order], bucket_offsets, depth)
        lcp = np.zeros(len(order), np.int64)
        lcp[successors] = hashes.common_extension(
            order[successors - 1], order[successors], depth
        )
        if _verify_common_prefixes(
            data, order[successors - 1], order[successors], lcp[successors], depth
        ):
            return order, lcp
    raise ArithmeticError("every hash base led to a collision")


def _merge_sort(
    hashes: PrefixHashes, order: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes with a bottom-up merge sort, vectorised across all buckets."""
    starts = bucket_offsets[:-1]
    ends = bucket_offsets[1:]
    width = 1
    while (unsorted := ends - starts > width).any():
        starts, ends = starts[unsorted], ends[unsorted]
        merge_counts = (ends - starts + width - 1) // (2 * width)
        midpoints = (
            np.repeat(starts, merge_counts) + (2 * ranges(0, merge_counts) + 1) * width
        )
        stops = np.minimum(midpoints + width, np.repeat(ends, merge_counts))
        needs_merge = ~hashes.in_order(order[midpoints - 1], order[midpoints], depth)
        if needs_merge.any():
            _merge(
                hashes, order, midpoints[needs_merge], stops[needs_merge], width, depth
            )
        width *= 2
    return order


def _merge(
    hashes: PrefixHashes,
    order: np.ndarray,
    midpoints: np.ndarray,
    stops: np.ndarray,
    width: int,
    depth: int,
) -> None:
    """Merge runs by placing right-run suffixes via binary search; left-run ones fill the gaps."""
    sizes = stops - midpoints
    starts = midpoints - width
    right_suffixes = order[ranges(midpoints, sizes)]
    left_starts = np.repeat(starts, sizes)
    ranks = np.zeros(len(right_suffixes), np.int64)
    for bit in reversed(range(width.bit_length())):
        probe = np.minimum(ranks + (1 << bit), width)
        ranks = np.where(
            hashes.in_order(order[left_starts + probe - 1], right_suffixes, depth),
            probe,
            ranks,
        )
    left_suffixes = order[ranges(starts, np.full(len(starts), width))]
    positions = ranges(starts, sizes + width)
    order[positions] = -1
    # The running maximum is a no-op unless a hash collision would put two suffixes at one position.
    order[np.maximum.accumulate(left_starts + ranks) + ranges(0, sizes)] = (
        right_suffixes
    )
    order[positions[order[positions] < 0]] = left_suffixes


def _verify_common_prefixes(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, lcp: np.ndarray, depth: int
) -> bool:
    """Check against the raw bytes that adjacent suffixes share ``lcp`` bytes and are in order.

    If the suffixes starting one byte earlier are also adjacent, skip the bytes that pair covers.
    """
    predecessor = np.full(len(data) + 1, -1)
    implied_lcp = np.zeros(len(data) + 1, np.int64)
    predecessor[right + 1], implied_lcp[right + 1] = left + 1, lcp - 1
    known_lcp = np.clip(implied_lcp[right] * (predecessor[right] == left), 0, lcp)
    remaining = lcp - known_lcp
    if not np.array_equal(
        data[ranges(left + known_lcp, remaining)],
        data[ranges(right + known_lcp, remaining)],
    ):
        return False
    has_mismatch = lcp < depth
    return bool(
        (data[(left + lcp)[has_mismatch]] < data[(right + lcp)[has_mismatch]]).all()
    )


def find_anchor_runs(
    data: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return boundaries, anchor positions and anchor hashes for runs of windows sharing an anchor.

    The anchor of a ``depth``-byte window is its minimizer: the leftmost k-gram with the smallest
    hash, where k is two fifths of ``depth``. Identical windows therefore have the same anchor at
    the same relative offset.
    """
    anchor_size = max(depth * 2 // 5, 1)
    num_candidates = depth - anchor_size + 1
    num_windows = max(len(data) - depth + 1, 0)
    starts = []
    positions = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for chunk_start in range(0, num_windows, _CHUNK_SIZE):
        hashes = mix64(
            PrefixHashes(
                data[chunk_start : chunk_start + _CHUNK_SIZE + depth - 1]
            ).of_all(anchor_size)
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = run_offsets(minima)[:-1]
        anchor_indices = (minima[run_starts] & _POSITION_MASK).astype(np.int64)
        starts.append(chunk_start + run_starts)
        positions.append(chunk_start + anchor_indices)
        keys.append(hashes[anchor_indices])
    return (
        np.concatenate([*starts, [num_windows]]),
        np.concatenate(positions),
        np.concatenate(keys),
    )
