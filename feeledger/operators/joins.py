"""Joins that tolerate key skew on the many side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, and an aggregate already partitioned by the join key does not. The null-safe
    comparison forces a separate shuffle, which enables the skew join optimization.
    """
    aliases = {name: f"_key_{name}" for name in key}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
