"""Test that sliced scans match a per-group Python loop and distribute skewed groups evenly."""

import pytest
from hypothesis import HealthCheck, example, given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feeledger.operators import scans
from feeledger.sources.scratch import materialize
from tests.compare import assert_same_rows

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, "", "hot", "hot", "é"]), st.none() | st.integers(-9, 9)
    ),
    max_size=80,
)


def expected_aggregates(frame: list[int | None]) -> tuple:
    values = [value for value in frame if value is not None]
    return (
        len(frame),
        sum(values),
        max(values, default=None),
        values[-1] if values else None,
    )


@pytest.mark.parametrize("by", [[], ["key"]])
@search(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=ROWS_STRATEGY)
@example(
    rows=[("hot" if n % 3 else None, n if n % 17 == 1 else None) for n in range(200)]
)
def test_running_aggregates_match_python_reference(spark, tiny_slices, by, rows):
    numbered = [(index, key, value) for index, (key, value) in enumerate(rows)]
    expected = []
    for index, key, value in numbered:
        group = [row for row in numbered if not by or row[1] == key]
        before = [row[2] for row in group if row[0] < index]
        after = [row[2] for row in reversed(group) if row[0] > index]
        expected.append(
            (
                index,
                key,
                value,
                *expected_aggregates(before),
                *expected_aggregates(after),
            )
        )

    def build_aggs(prefix: str) -> dict[str, scans.RunningAggregate]:
        agg_funcs = (scans.total, scans.highest, scans.nearest)
        aggs = [
            scans.row_count(),
            *(agg_func(F.col("value")) for agg_func in agg_funcs),
        ]
        return {f"{prefix}{i}": agg for i, agg in enumerate(aggs)}

    df = spark.createDataFrame(numbered, "place long, key string, value long")
    result = (
        scans.scan(df, ["place"], by)
        .before(**build_aggs("before"))
        .after(**build_aggs("after"))
    )
    assert_same_rows(result.rows, expected)


def test_slice_boundaries_from_another_dataframe_do_not_affect_results(
    spark, tiny_slices
):
    full_df = spark.range(1000).selectExpr("id", "id % 3 AS key")
    subset_df = full_df.filter("id < 30 OR id >= 990")
    counted = scans.scan(subset_df, ["id"], ["key"], like=full_df).before(
        earlier=scans.row_count()
    )
    subset_ids = [*range(30), *range(990, 1000)]
    assert_same_rows(
        counted.rows, [(n, n % 3, index // 3) for index, n in enumerate(subset_ids)]
    )


def test_joined_struct_fields_can_be_filtered_and_selected(spark, tiny_slices):
    df = spark.range(6).selectExpr("id", "id % 2 AS key")
    lookup_df = spark.range(2).selectExpr(
        "id AS key", "struct(id AS a, id + 5 AS b, 0 AS c) AS shared"
    )
    numbered = scans.scan(df, ["id"], ["key"]).before(place=scans.row_number())
    joined = numbered.join(materialize(lookup_df)).filter("shared.b - place > 2")
    assert_same_rows(
        joined.select("id", "shared.a"), [(0, 0), (1, 1), (2, 0), (3, 1), (5, 1)]
    )


def test_skewed_group_with_tied_timestamps_is_sliced_evenly(spark, tiny_slices):
    df = spark.range(96_000).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id DIV 5) AS key",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' ts",
    )
    sliced = scans.scan(df, ["ts", "id"], ["key"]).sliced
    sizes = [
        row["count"] for row in sliced.groupBy(sliced.columns[-1]).count().collect()
    ]
    assert len(sizes) == 64 and max(sizes) < 2 * 1500


def test_range_buckets_preserve_order_and_colocate_duplicates(spark):
    df = spark.range(3000).selectExpr("id * 7 % 1000 AS position")
    bucketed = (
        scans.assign_range_buckets(df, ["position"], 4, "part")
        .distinct()
        .orderBy("position")
    )
    buckets = [row.part for row in bucketed.collect()]
    assert (
        len(buckets) == 1000
        and buckets == sorted(buckets)
        and set(buckets) == {0, 1, 2, 3}
    )
