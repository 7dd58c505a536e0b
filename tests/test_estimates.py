"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from math import ceil

import pytest

from feeledger.operators.estimates import estimate_references
from feeledger.plans import reports
from feeledger.sources.stores import get_latest_run
from tests.builders import ledger_row, write_tables
from tests.compare import assert_same_rows, query


def test_distinct_reference_estimates_are_within_tolerance(spark, tables_dir):
    exact = query(
        tables_dir,
        """SELECT customer, period, count(*), count(DISTINCT reference_number)
           FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), 'all']) AS period FROM ledger)
           WHERE customer IS NOT NULL AND ts IS NOT NULL AND reference_number IS NOT NULL
           GROUP BY ALL""",
    )
    estimated = reports.approx_distinct_references(spark, tables_dir).collect()
    assert sorted(row[:3] for row in estimated) == sorted(row[:3] for row in exact)
    for (*_, estimate), (*_, exact_count) in zip(sorted(estimated), sorted(exact)):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_stored_sketches_merge_across_month_range(spark, medium_dir, tmp_path):
    reports.approx_distinct_references(spark, medium_dir, str(tmp_path))
    sketches_df = spark.read.parquet(
        get_latest_run(spark, f"{tmp_path}/reference_sketches")
    )
    result = estimate_references(
        sketches_df.filter("period BETWEEN '2023-03' AND '2023-05'")
    ).first()
    [(exact_count,)] = query(
        medium_dir,
        """SELECT count(DISTINCT reference_number) FROM ledger
           WHERE customer IS NOT NULL AND ts >= '2023-03-01' AND ts < '2023-06-01'""",
    )
    assert result.reference_estimate == pytest.approx(exact_count, rel=0.05)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, tables_dir):
    exact = query(
        tables_dir,
        """SELECT department, fee_type, list(quantity ORDER BY quantity) FROM ledger
           WHERE department IS NOT NULL AND fee_type IS NOT NULL AND quantity >= 1 GROUP BY ALL""",
    )
    estimated = reports.approx_quantity_percentiles(spark, tables_dir).collect()
    assert sorted(row[:3] for row in estimated) == sorted(
        (*row[:2], len(row[2])) for row in exact
    )
    for row, (*_, quantities) in zip(sorted(estimated), sorted(exact)):
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(quantities, value) + 1
            max_rank = bisect_right(quantities, value)
            tolerance = 0.005 * len(quantities) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= ceil(quantile * len(quantities))
                <= max_rank + tolerance
            )


def test_percentiles_preserve_precision_of_large_quantities(spark, tmp_path):
    quantities = {"Carton": 2**53 + 1, "Tape": 2**63 - 2}
    rows = [
        ledger_row(n, None, fee_type=fee, quantity=quantities[fee])
        for n, fee in enumerate(quantities)
    ]
    estimated_df = reports.approx_quantity_percentiles(
        spark, write_tables(tmp_path, ledger=rows)
    )
    assert_same_rows(estimated_df.select("fee_type", "p90"), list(quantities.items()))


def test_frequent_references_match_exact_counts(spark, tables_dir):
    exact = query(
        tables_dir,
        """SELECT reference_number, count(*) FROM ledger WHERE reference_number IS NOT NULL
           GROUP BY reference_number QUALIFY count(*) * 500 >= sum(count(*)) OVER ()""",
    )
    assert_same_rows(reports.approx_frequent_references(spark, tables_dir), exact)
