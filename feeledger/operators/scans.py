"""Skew-resistant running aggregates (prefix scans) over ordered rows.

A window function processes each partition in a single task, so numbering a whole table or
processing one very large session does not scale. A scan instead range-partitions the rows into
slices of roughly equal size, regardless of group boundaries. Each slice runs an ordinary window,
and the few groups that span slices merge in partial aggregates from a small carry-over table.

Slice boundaries are sampled once and embedded in the plan as literals, so a retried task sees
the same slices. The boundaries affect only load balancing, never the result.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feeledger.session import get_parallelism

# Up to this row count, one task per group is faster than sampling boundaries and merging slices.
MAX_UNSLICED_ROWS_KEY = "spark.feeledger.maxUnslicedRows"
DEFAULT_MAX_UNSLICED_ROWS = 100_000

# Using several slices per task reduces skew from hash collisions when assigning slices to tasks.
SLICES_PER_TASK = 8
# Limits the size of the sample, the boundary list and the carry-over table.
MAX_SLICES = 32_768
SAMPLED_ROWS_PER_SLICE = 32

_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
_POSITION = "_position"
_SLICE = "_slice"


@dataclass(frozen=True)
class Cuts:
    """Range boundaries between slices, with hashes of the groups that contain them.

    The boundaries form a binary search tree, stored in ``levels`` as one constant array per level.
    """

    levels: list[Column]
    group_hashes: set[int]

    @classmethod
    def sample(
        cls, df: DataFrame, sort_key: Column, size: int, num_slices: int, least: int = 1
    ) -> "Cuts":
        """Choose evenly spaced boundaries from a sample of ``df``, which has ``size`` rows.

        Groups containing fewer than ``least`` boundaries are not split.
        """
        sort_keys = df.select(sort_key.alias(_POSITION))
        quantile_sql = f"cut -> get(drawn, int(cut / {num_slices} * size(drawn)))"
        bounds = (
            sort_keys.sample(
                min(1.0, num_slices * SAMPLED_ROWS_PER_SLICE / size), seed=0
            )
            .selectExpr(f"sort_array(collect_list({_POSITION})) AS drawn")
            .selectExpr(
                f"explode(transform(sequence(1, {num_slices - 1}), {quantile_sql})) AS cut"
            )
            .select(F.to_json("cut", _LOSSLESS_JSON_OPTIONS), F.xxhash64("cut.group"))
            .toDF("json", "hash")
            .collect()
        )
        bounds_per_group = Counter(bound.hash for bound in bounds)
        bounds = [bound for bound in bounds if bounds_per_group[bound.hash] >= least]
        level_type = ArrayType(sort_keys.schema[_POSITION].dataType)
        levels = []
        for height in reversed(range(len(bounds).bit_length())):
            nodes = ",".join(
                bound.json for bound in bounds[2**height - 1 :: 2 ** (height + 1)]
            )
            levels.append(
                F.from_json(F.lit(f"[{nodes}]"), level_type, _LOSSLESS_JSON_OPTIONS)
            )
        return cls(levels, {bound.hash for bound in bounds})

    def count(
        self, df: DataFrame, output_col: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add a column counting the leading boundaries that satisfy ``predicate`` for each row.

        The binary search uses one projection per level. A higher-order function over the levels
        would be shorter, but Spark interprets lambdas instead of generating code for them.
        """
        node_index = F.col(output_col)
        df = df.withColumn(output_col, F.lit(0))
        for level in self.levels:
            branch = F.when(predicate(F.get(level, node_index)), 1).otherwise(0)
            df = df.withColumn(output_col, node_index * 2 + branch)
        # The optimizer traces join keys back through projections, which here doubles the
        # expression size at every level. A generator acts as an optimization barrier.
        return _explode(df, output_col, F.array(node_index), [output_col])

    def assign(self, df: DataFrame, sort_key: Column, output_col: str) -> DataFrame:
        """Add a slice ID: the number of boundaries at or before ``sort_key``, or 0 if it is null."""
        keyed_df = df.withColumn(_POSITION, sort_key)
        row_key = F.col(_POSITION)
        return self.count(keyed_df, output_col, lambda bound: bound <= row_key).drop(
            _POSITION
        )

    def divides(self, keys: Sequence[str]) -> Column:
        """Return a predicate that matches rows whose group contains a slice boundary."""
        hashes = ", ".join(f"{value}L" for value in sorted(self.group_hashes))
        return (
            F.expr(f"xxhash64({', '.join(keys)}) IN ({hashes})")
            if keys
            else F.lit(True)
        )


@dataclass(frozen=True)
class RunningAggregate:
    """An input value, its aggregate function and a function to merge results across slices."""

    value: Column
    reduce: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    follows_order: bool = False


def total(value: Column) -> RunningAggregate:
    """Return a running sum, or a count of true values for booleans, that defaults to 0."""
    return RunningAggregate(
        value.cast("long"),
        F.sum,
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def row_count() -> RunningAggregate:
    """Return a running row count."""
    return total(F.lit(1))


def row_number(start: int = 1) -> RunningAggregate:
    """Return an aggregate that numbers rows in scan order, beginning at ``start``."""
    count_agg = row_count()
    return replace(
        count_agg, merge=lambda local, carry: count_agg.merge(local, carry) + start
    )


def highest(value: Column) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def nearest(value: Column) -> RunningAggregate:
    """Return an aggregate that takes the nearest non-null value (forward or backward fill)."""
    return RunningAggregate(
        value, lambda column: F.last(column, True), F.coalesce, follows_order=True
    )


@dataclass(frozen=True)
class Scan:
    """Ordered rows assigned to slices. Chained ``before`` and ``after`` calls shuffle them once."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: Cuts | None
    large_only: bool = False

    @property
    def rows(self) -> DataFrame:
        """The input rows with all running aggregates added so far."""
        return self.sliced.drop(_SLICE)

    def before(self, **aggs: RunningAggregate) -> "Scan":
        """Add columns that aggregate the group's preceding rows, excluding the current row."""
        return self._run(aggs, forward=True)

    def after(self, **aggs: RunningAggregate) -> "Scan":
        """Add columns that aggregate the group's following rows, excluding the current row."""
        return self._run(aggs, forward=False)

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Inner-join to a table with one row per group, without reshuffling the scanned rows.

        Each lookup row is replicated to every slice its group spans, so a skewed group stays split.
        """
        if self.cuts is None:
            return self.rows.join(lookup_df, list(self.keys))
        group_key = F.expr(_group_key_sql(self.keys))
        if self.large_only:
            # Cast before hashing: hashes depend on key types, which may differ in the lookup table.
            dtypes = dict(self.sliced.dtypes)
            cast_keys = [f"try_cast({key} AS {dtypes[key]})" for key in self.keys]
            group_key = F.when(self.cuts.divides(cast_keys), group_key)
        slice_ranges = self.cuts.count(
            lookup_df, "_first", lambda bound: bound["group"] < group_key
        )
        slice_ranges = self.cuts.count(
            slice_ranges, "_last", lambda bound: bound["group"] <= group_key
        )
        replicated = _explode(
            slice_ranges, _SLICE, F.sequence("_first", "_last"), ["_first", "_last"]
        )
        return self.sliced.join(replicated, [*self.keys, _SLICE]).drop(_SLICE)

    def _run(self, aggs: dict[str, RunningAggregate], forward: bool) -> "Scan":
        partition_cols = (
            self.keys if self.keys and self.cuts is None else (*self.keys, _SLICE)
        )
        window = _scan_window(partition_cols, self.order, forward)
        local_cols = {
            name: agg.reduce(agg.value).over(window) for name, agg in aggs.items()
        }
        if self.cuts is None:
            null_carry = F.lit(None)
            result_cols = {
                name: agg.merge(local_cols[name], null_carry)
                for name, agg in aggs.items()
            }
            return replace(self, sliced=self.sliced.withColumns(result_cols))

        carry_df = self._carries(aggs, forward)
        join_condition = F.expr(
            f"{_SLICE} = _to_slice AND {_group_key_sql(self.keys)} = _to_group"
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in aggs.items()
        }
        sliced = (
            self.sliced.withColumns(local_cols)
            .join(F.broadcast(carry_df), join_condition, "left")
            .withColumns(merged_cols)
            .drop(*carry_df.columns)
        )
        return replace(self, sliced=sliced)

    def _carries(self, aggs: dict[str, RunningAggregate], forward: bool) -> DataFrame:
        """For each slice of a split group, aggregate the group's earlier slices in scan order.

        Only the first and last group of a slice can extend beyond it, so the result has at most
        ``2 * MAX_SLICES`` rows regardless of the table size.
        """
        partial_aggs = (
            self.sliced.filter(self.cuts.divides(self.keys))
            .groupBy(_SLICE, *self.keys)
            .agg(
                *(self._summary(agg, forward).alias(name) for name, agg in aggs.items())
            )
            .selectExpr(
                f"{_SLICE} AS _to_slice",
                f"{_group_key_sql(self.keys)} AS _to_group",
                *aggs,
            )
        )
        window = _scan_window(["_to_group"], ["_to_slice"], forward)
        carry_cols = (
            agg.reduce(F.col(name)).over(window).alias(f"_carried_{name}")
            for name, agg in aggs.items()
        )
        return partial_aggs.select("_to_slice", "_to_group", *carry_cols)

    def _summary(self, agg: RunningAggregate, forward: bool) -> Column:
        if not agg.follows_order:
            return agg.reduce(agg.value)
        last_by = F.max_by if forward else F.min_by
        sort_key = F.expr(f"({', '.join(self.order)})")
        return last_by(agg.value, F.when(agg.value.isNotNull(), sort_key))


def scan(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    like: DataFrame | None = None,
    size: int | None = None,
    large_only: bool = False,
) -> Scan:
    """Prepare ``df`` for running aggregates, grouped by ``by`` and sorted by ``order_by``.

    ``order_by`` must be unique within each group. Sampling boundaries reads the ``by`` and
    ``order_by`` columns, after counting the rows unless ``size`` is given. If ``df`` is expensive
    to compute, pass a cheaper superset as ``like`` to count and sample instead.

    With ``large_only``, only groups large enough to fill a slice are split. The rest are
    hash-partitioned by key and need no boundary search or carry-over, which suits data with many
    small groups.
    """
    keys, order_by = tuple(by), tuple(order_by)
    sample_source = df if like is None else like
    size = sample_source.count() if size is None else size
    num_slices = _slice_count(sample_source, size)
    if num_slices >= 2:
        sort_key = _position_struct(keys, order_by)
        cuts = Cuts.sample(
            sample_source, sort_key, size, num_slices, least=2 if large_only else 1
        )
        if cuts.levels:
            search_key = (
                F.when(cuts.divides(keys), sort_key) if large_only else sort_key
            )
            return Scan(
                cuts.assign(df, search_key, _SLICE), keys, order_by, cuts, large_only
            )
    return Scan(df.withColumn(_SLICE, F.lit(0)), keys, order_by, None)


def assign_range_buckets(
    df: DataFrame, order_by: Sequence[str], num_buckets: int, output_col: str
) -> DataFrame:
    """Add a zero-based bucket ID that splits rows into roughly equal ranges of ``order_by``."""
    size = df.count()
    if num_buckets < 2 or size == 0:
        return df.withColumn(output_col, F.lit(0))
    sort_key = _position_struct((), order_by)
    return Cuts.sample(df, sort_key, size, min(num_buckets, MAX_SLICES)).assign(
        df, sort_key, output_col
    )


def _slice_count(df: DataFrame, size: int) -> int:
    conf = df.sparkSession.conf
    if size <= int(conf.get(MAX_UNSLICED_ROWS_KEY, str(DEFAULT_MAX_UNSLICED_ROWS))):
        return 1
    return min(get_parallelism(df.sparkSession) * SLICES_PER_TASK, MAX_SLICES, size)


def _explode(
    df: DataFrame, output_col: str, values: Column, input_cols: Sequence[str]
) -> DataFrame:
    """Explode ``values`` into ``output_col`` and drop the ``input_cols`` it is derived from.

    The input columns are moved to the front because Spark 4.1 tracks them by ordinal, which
    becomes stale if it later splits a preceding struct column into its fields.
    """
    reordered = df.selectExpr(*input_cols, f"* EXCEPT ({', '.join(input_cols)})")
    exploded = reordered.withColumn("_element", F.explode(values))
    return exploded.drop(*input_cols).withColumnRenamed("_element", output_col)


def _group_key_sql(keys: Sequence[str]) -> str:
    """Return SQL for a composite group key. Using a struct makes key equality null-safe."""
    return f"struct({', '.join(keys)})" if keys else "0"


def _position_struct(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.expr(f"struct({_group_key_sql(keys)} AS group, {', '.join(order_by)})")


def _scan_window(
    keys: Sequence[str], order_by: Sequence[str], forward: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(
        *(order_by if forward else map(F.desc, order_by))
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)
