"""Checksums that are independent of row order and can be merged across partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since ``xxhash64`` skips nulls."""
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(f"xxhash64({seed}, {hash_args})")


def rows_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate digest string that is equal for groups with the same multiset of rows.

    The digest combines the row count and the sums of two independent row hashes, so the
    aggregation state has a fixed size regardless of group size.
    """
    hash_sums = (
        F.sum(row_hash(columns, seed).cast("decimal(28,0)")) for seed in (1, 2)
    )
    return F.concat_ws("_", F.count("*"), *hash_sums)


def checksum(df: DataFrame) -> str:
    """Compute a DataFrame's checksum, ignoring row and column order."""
    return df.agg(rows_digest(sorted(df.columns))).first()[0]
