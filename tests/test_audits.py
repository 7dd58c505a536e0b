"""Boundary tests for audits and reports, using hand-built ledgers."""

from itertools import pairwise
from random import Random

from feeledger.operators.components import connected_components
from feeledger.plans import audits, reports
from feeledger.sources.stores import get_latest_run
from tests.builders import timestamp_at, ledger_row, write_tables
from tests.compare import assert_same_rows, query

SECONDS_PER_DAY = 24 * 60 * 60


def write_ledger(tmp_path, orders: dict[str, list[dict]]) -> str:
    rows = [
        (order_id, overrides)
        for order_id, lines in orders.items()
        for overrides in lines
    ]
    ledger = [
        ledger_row(seq, order_id, **overrides)
        for seq, (order_id, overrides) in enumerate(rows)
    ]
    return write_tables(tmp_path, ledger=ledger)


def fee_rows(*fee_types: str) -> list[dict]:
    return [{"fee_type": fee_type} for fee_type in fee_types]


def test_next_id_flags_collision_in_reordered_ledger(spark, tmp_path):
    input_dir = write_ledger(tmp_path, {"WO-1000000": [{}], "WO-999999": [{}]})
    expected = (2, "WO-999999", 999_999, "WO-1000000", 1_000_000, True)
    assert_same_rows(audits.next_work_order_id(spark, input_dir), [expected])


def test_duplicate_orders_require_same_multiset_of_lines(spark, tmp_path):
    orders = {
        "original": fee_rows("A", "A", None),
        "reordered": fee_rows(None, "A", "A"),
        "recounted": fee_rows("A", None, None),
        "empty label": fee_rows("A", "A", ""),
    }
    duplicates_df = audits.double_entered_orders(spark, write_ledger(tmp_path, orders))
    assert_same_rows(duplicates_df, [("reordered", "original", "ACE100", "PO-0", 3, 3)])


def test_mistyped_references_match_one_edit_within_one_day_inclusive(spark, tmp_path):
    long_prefix = "x" * 700
    references = {
        "base": ("AB1122", 0),
        "inserted": ("AB11222", -SECONDS_PER_DAY),
        "replaced": ("📦B1122", SECONDS_PER_DAY),
        "too late": ("AB1123", SECONDS_PER_DAY + 1),
        "swapped": ("BA1122", 1),
        "too short": ("AB112", 1),
        "long": (f"{long_prefix}1", 0),
        "long too": (f"{long_prefix}2", 0),
    }
    orders = {
        name: [{"reference_number": text, "ts": timestamp_at(offset)}]
        for name, (text, offset) in references.items()
    }
    pairs_df = audits.mistyped_references(spark, write_ledger(tmp_path, orders))
    assert_same_rows(
        pairs_df.select("first_id", "second_id"),
        [("base", "inserted"), ("base", "replaced"), ("long", "long too")],
    )


def test_detects_edits_at_any_position_in_long_repetitive_reference(spark, tmp_path):
    half = "x" * 16_000
    references = {
        "base": half * 2,
        "start": "y" + half[1:] + half,
        "middle": half + "z" + half,
        "end": half * 2 + "w",
        "two edits": "vv" + half * 2,
    }
    orders = {name: [{"reference_number": text}] for name, text in references.items()}
    pairs_df = audits.mistyped_references(spark, write_ledger(tmp_path, orders))
    expected = [("base", name) for name in ("start", "middle", "end")]
    assert_same_rows(pairs_df.select("first_id", "second_id"), expected)


def test_association_rule_at_min_confidence_flags_single_fee_orders(spark, tmp_path):
    orders = {f"pair {n}": fee_rows("A", "B", *map(str, range(n))) for n in range(18)}
    orders |= {"alone 1": fee_rows("A"), "alone 2": fee_rows("A", "A")}
    orders |= {f"too few {n}": fee_rows("C", "D") for n in range(18)} | {
        "alone 3": fee_rows("C")
    }
    missing_df = audits.missing_companion_fees(spark, write_ledger(tmp_path, orders))
    assert_same_rows(
        missing_df, [("alone 1", "B", "A", 0.9), ("alone 2", "B", "A", 0.9)]
    )


def test_includes_fee_bundle_at_min_support(spark, tmp_path):
    orders = {f"none {n}": fee_rows(None) for n in range(687)}
    orders |= {f"common {n}": fee_rows("b", "A", "b") for n in range(7)}
    orders |= {f"rare {n}": fee_rows("A", "C") for n in range(6)}
    bundles_df = reports.frequent_fee_bundles(spark, write_ledger(tmp_path, orders))
    assert_same_rows(bundles_df, [("A|b", 2, 7, 0.01)])


def test_outliers_use_lower_median_without_overflow(spark, tmp_path):
    orders = {
        "small": [{"quantity": quantity} for quantity in (1, 2, 2, 3, 39, 40)],
        "huge": [{"fee_type": "Tape", "quantity": 2**63 - 1}],
    }
    outliers_df = audits.quantity_outliers(spark, write_ledger(tmp_path, orders))
    assert_same_rows(outliers_df.select("quantity", "median_quantity"), [(40, 2)])


def test_billed_and_unbillable_counts_reconcile_with_ledger(spark, odd_dir, tmp_path):
    statements_df = reports.customer_fee_statement(spark, odd_dir, str(tmp_path))
    unbillable_df = spark.read.parquet(
        get_latest_run(spark, f"{tmp_path}/unbillable_rows")
    )
    billed_count = sum(row.line_count for row in statements_df.collect())
    assert [(billed_count + unbillable_df.count(),)] == query(
        odd_dir, "SELECT count(*) FROM ledger"
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    nodes = Random(0).sample(range(-500, 500), 260)
    chain = nodes[:200]
    star = nodes[200:250]
    cycle = nodes[250:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle[:1]),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges * 2, "one long, other long")
    )
    components = (chain, star, cycle)
    assert_same_rows(
        roots_df,
        [
            (node, min(members))
            for members in components
            for node in sorted(members)[1:]
        ],
    )
