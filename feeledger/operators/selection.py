"""Filter large tables to a set of IDs using predicate pushdown and semi joins."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feeledger.operators.joins import lookup

# About 64 MB as a hash table.
MAX_BROADCAST_IDS = 1_000_000

# Number of buckets used to summarize the IDs, and the maximum number of ranges they merge into.
_CELLS, _MAX_RANGES = 1024, 16


@dataclass(frozen=True)
class KeySet:
    """The set of non-null integer IDs in one ``column`` of a DataFrame."""

    rows: DataFrame
    column: str

    @cached_property
    def _extent(self) -> Row:
        return self.rows.agg(
            F.count(self.column), F.min(self.column), F.max(self.column)
        ).first()

    @cached_property
    def ranges(self) -> list[tuple[int, int]]:
        """Up to ``_MAX_RANGES`` inclusive ranges that cover all IDs and skip the widest gaps."""
        id_count, min_id, max_id = self._extent
        if id_count == 0 or max_id - min_id < 4 * id_count:
            return [(min_id, max_id)] if id_count else []
        bucket = F.expr(f"{self.column} DIV {(max_id - min_id) // _CELLS + 1}")
        bucket_bounds = self.rows.groupBy(bucket).agg(
            F.min(self.column), F.max(self.column)
        )
        _, min_ids, max_ids = zip(*sorted(bucket_bounds.collect()))
        indices_by_gap = sorted(
            range(1, len(min_ids)), key=lambda i: max_ids[i - 1] - min_ids[i]
        )
        split_indices = sorted([0, *indices_by_gap[: _MAX_RANGES - 1], len(min_ids)])
        return [
            (min_ids[start], max_ids[end - 1]) for start, end in pairwise(split_indices)
        ]

    def overlaps(self, low: int, high: int) -> bool:
        """Return whether any ID range overlaps the inclusive interval ``[low, high]``."""
        return any(start <= high and low <= end for start, end in self.ranges)

    def within_ranges(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to ``ranges`` with a predicate that can be pushed down to Parquet."""
        predicates = (
            f"{self.column} BETWEEN {start} AND {end}" for start, end in self.ranges
        )
        return table.filter(" OR ".join(predicates) or "false")

    def narrow(self, table: DataFrame) -> DataFrame:
        """Prefilter ``table`` without a shuffle. The result may still contain other IDs."""
        candidates = self.within_ranges(table)
        if not self._fits_broadcast:
            return candidates
        return candidates.join(
            F.broadcast(self.rows.select(self.column)), self.column, "left_semi"
        )

    def pick(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows that match these IDs, using a hash join to avoid a sort."""
        if self._fits_broadcast:
            return self.narrow(table)
        ids = self.rows.select(self.column).distinct().hint("shuffle_hash")
        return lookup(self.within_ranges(table), ids, [self.column], "left_semi")

    @property
    def _fits_broadcast(self) -> bool:
        return self._extent[0] <= MAX_BROADCAST_IDS
