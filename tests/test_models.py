"""Evaluate the models on held-out orders against naive baselines."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from feeledger.models import carrier
from feeledger.plans import learning
from feeledger.plans.reports_sql import DAILY_WORKLOAD
from feeledger.sources.stores import get_latest_run
from feeledger.sources.tables import Tables
from tests.builders import FEES, BASE_TIME, ledger_row, write_tables
from tests.compare import assert_same_rows, query


def read(tables_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def fee_of(row) -> tuple:
    return row["department"], row["fee_type"]


def read_fee_catalog(tables_dir: str) -> set[tuple]:
    return {fee_of(row) for row in read(tables_dir, "fee_catalog")}


def split_orders(
    tables_dir: str, header_filter=lambda header: True
) -> tuple[dict, dict]:
    """Return train and test rows keyed by order ID, holding out the latest 20% of orders."""
    orders = defaultdict(list)
    for row in sorted(read(tables_dir, "ledger"), key=lambda row: row["ledger_seq"]):
        orders[row["work_order_id"]].append(row)
    orders.pop(None, None)
    eligible = [
        (order_id, rows) for order_id, rows in orders.items() if header_filter(rows[0])
    ]
    split_index = len(eligible) - len(eligible) // 5
    return dict(eligible[:split_index]), dict(eligible[split_index:])


def has_carrier(header: dict) -> bool:
    return header["carrier_type"] in ("SPD", "LTL")


@pytest.fixture
def learnable(tables_dir, medium_dir) -> bool:
    """Whether to check model quality. Edge-case tables are random, so only structure is checked."""
    return tables_dir == medium_dir


def test_customer_segmentation(spark, tables_dir, learnable, tmp_path):
    fees = sorted(read_fee_catalog(tables_dir))
    known_customers = {row["customer"] for row in read(tables_dir, "customer_catalog")}
    counts = defaultdict(lambda: np.zeros(len(fees)))
    for row in read(tables_dir, "ledger"):
        if row["customer"] in known_customers and fee_of(row) in fees:
            counts[row["customer"]][fees.index(fee_of(row))] += 1
    mixes = {customer: lines / lines.sum() for customer, lines in counts.items()}

    result = learning.customer_fee_mix_segments(
        spark, tables_dir, str(tmp_path)
    ).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (c, n.sum()) for c, n in counts.items()
    )
    assert {row.segment for row in result} == set(range(min(6, len(mixes))))
    centroids = {
        segment: np.mean(
            [mixes[row.customer] for row in result if row.segment == segment], axis=0
        )
        for segment in {row.segment for row in result}
    }
    for row in result:
        distances = {
            s: np.linalg.norm(mixes[row.customer] - c) for s, c in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.segment], abs=1e-9)
        assert row.distance <= min(distances.values()) + 1e-9
    stored = spark.read.parquet(
        get_latest_run(spark, f"{tmp_path}/segment_mixes")
    ).collect()
    assert len(stored) == len(centroids) * len(fees)
    for row in stored:
        assert row.mean_share == pytest.approx(
            centroids[row.segment][fees.index(fee_of(row))]
        )
    if learnable:
        points = np.array(list(mixes.values()))
        baseline_sse = ((points - points.mean(axis=0)) ** 2).sum()
        assert sum(row.distance**2 for row in result) <= 0.7 * baseline_sse


def test_six_fee_mixes_yield_six_segments_despite_imbalance(spark, tmp_path):
    fees = [FEES[0]] * 30 + FEES[1:6]
    input_dir = write_tables(
        tmp_path,
        customer_catalog=[
            {"customer": f"C{n}", "list_pos": n} for n in range(len(fees))
        ],
        ledger=[
            ledger_row(n, None, customer=f"C{n}", department=department, fee_type=fee)
            for n, (department, fee) in enumerate(fees)
        ],
    )
    result = learning.customer_fee_mix_segments(spark, input_dir).collect()
    assert sorted(Counter(row.segment for row in result).values()) == [
        1,
        1,
        1,
        1,
        1,
        30,
    ]


def test_carrier_prediction(spark, tables_dir, learnable):
    train, holdout = split_orders(tables_dir, has_carrier)
    result = learning.carrier_type_prediction(spark, tables_dir).collect()
    labels = [(order_id, rows[0]["carrier_type"]) for order_id, rows in holdout.items()]
    assert sorted(row[:2] for row in result) == sorted(labels)
    for row in result:
        assert 0 <= row.ltl_probability <= 1
        assert row.predicted == ("LTL" if row.ltl_probability >= 0.5 else "SPD")
    if learnable:
        [(majority, _)] = Counter(
            rows[0]["carrier_type"] for rows in train.values()
        ).most_common(1)
        baseline_accuracy = mean(row.carrier_type == majority for row in result)
        assert (
            mean(row.carrier_type == row.predicted for row in result)
            >= baseline_accuracy + 0.2
        )


def test_carrier_model_has_no_label_leakage_and_can_be_loaded(
    spark, small_dir, tmp_path
):
    _, holdout = split_orders(small_dir, has_carrier)
    masked = [
        row | {"carrier_type": "SPD"} if row["work_order_id"] in holdout else row
        for row in read(small_dir, "ledger")
    ]
    learning.carrier_type_prediction(spark, small_dir, f"{tmp_path}/out")
    model = PipelineModel.load(get_latest_run(spark, f"{tmp_path}/out/carrier_model"))
    scored = carrier.predict_carrier(
        model, carrier.build_order_features(Tables(spark, small_dir).ledger)
    )
    probabilities = {row.work_order_id: row.ltl_probability for row in scored.collect()}
    result = learning.carrier_type_prediction(
        spark, write_tables(tmp_path / "in", ledger=masked)
    )
    for row in result.collect():
        assert row.ltl_probability == pytest.approx(
            probabilities[row.work_order_id], abs=1e-6
        )


@pytest.mark.parametrize("only", ["SPD", "LTL"])
def test_carrier_model_handles_single_class_training_data(spark, tmp_path, only):
    rows = [ledger_row(n, f"WO-{n}", carrier_type=only) for n in range(5)]
    result = learning.carrier_type_prediction(
        spark, write_tables(tmp_path, ledger=rows)
    )
    assert_same_rows(result.select("work_order_id", "predicted"), [("WO-4", only)])


def test_fee_suggestions(spark, tables_dir, learnable):
    catalog = read_fee_catalog(tables_dir)
    train, holdout = split_orders(tables_dir)
    cases = {}
    for order_id, rows in holdout.items():
        fees = [fee_of(row) for row in rows if fee_of(row) in catalog]
        if len(set(fees)) > 1:
            cases[order_id] = set(fees) - {fees[-1]}, fees[-1]

    suggested = defaultdict(dict)
    for row in learning.fee_suggestions(spark, tables_dir).collect():
        suggested[row.work_order_id][fee_of(row)] = row.suggestion_rank
    assert suggested.keys() == cases.keys()
    for order_id, (basket, _) in cases.items():
        assert (
            sorted(suggested[order_id].values()) == [1, 2, 3][: len(catalog - basket)]
        )
        assert suggested[order_id].keys() <= catalog - basket
    if learnable:
        counts = Counter(
            fee for rows in train.values() for fee in set(map(fee_of, rows)) & catalog
        )
        baseline_hit_rate = mean(
            target in [fee for fee, _ in counts.most_common() if fee not in basket][:3]
            for basket, target in cases.values()
        )
        hit_rate = mean(
            target in suggested[order_id] for order_id, (_, target) in cases.items()
        )
        assert hit_rate >= baseline_hit_rate + 0.2


def test_fees_from_notes(spark, tables_dir, learnable):
    catalog = read_fee_catalog(tables_dir)
    train, holdout = split_orders(tables_dir, lambda header: header["notes"])
    result = learning.fees_from_notes(spark, tables_dir).collect()
    assert sorted(row.work_order_id for row in result) == sorted(holdout)
    fee_by_notes = {}
    for row in result:
        rows = holdout[row.work_order_id]
        assert fee_of(row) in catalog
        assert row.recorded == (fee_of(row) in map(fee_of, rows))
        assert fee_by_notes.setdefault(rows[0]["notes"], fee_of(row)) == fee_of(row)
    if learnable:
        counts = Counter(
            fee for rows in train.values() for fee in set(map(fee_of, rows)) & catalog
        )
        [(most_common_fee, _)] = counts.most_common(1)
        baseline_hit_rate = mean(
            most_common_fee in map(fee_of, rows) for rows in holdout.values()
        )
        assert mean(row.recorded for row in result) >= baseline_hit_rate + 0.2


def test_workload_forecast(spark, tables_dir, learnable):
    days = sorted(row[:3] for row in query(tables_dir, DAILY_WORKLOAD))
    train, holdout = days[: -28 * 3], days[-28 * 3 :]
    result = learning.department_workload_forecast(spark, tables_dir).collect()
    assert sorted(row[:3] for row in result) == holdout
    assert all(
        math.isfinite(row.forecast_lines) and row.forecast_lines >= 0 for row in result
    )
    if learnable:
        means = {
            dept: mean(day[2] for day in train if day[1] == dept)
            for _, dept, _ in holdout
        }
        naive_mae = mean(
            abs(row.actual_lines - means[row.department]) for row in result
        )
        assert (
            mean(abs(row.actual_lines - row.forecast_lines) for row in result)
            <= 0.9 * naive_mae
        )


def test_forecast_repeats_weekly_seasonality_and_ignores_holdout(spark, tmp_path):
    days = [BASE_TIME + timedelta(days=day) for day in range(70)]
    train_times = [ts for ts in days[:42] for _ in range(ts.weekday() + 1)]
    rows = [
        ledger_row(n, None, ts=ts) for n, ts in enumerate(train_times + days[42:] * 9)
    ]
    result = learning.department_workload_forecast(
        spark, write_tables(tmp_path, ledger=rows)
    )
    for row in result.collect():
        expected = row.work_date.weekday() + 1 if row.department == "Shipping" else 0
        assert row.forecast_lines == pytest.approx(expected)


def test_forecast_is_empty_without_training_history(spark, tmp_path):
    rows = [
        ledger_row(day, None, ts=BASE_TIME + timedelta(days=day)) for day in (0, 27)
    ]
    input_dir = write_tables(tmp_path, ledger=rows)
    assert learning.department_workload_forecast(spark, input_dir).isEmpty()


def test_every_order_has_finite_anomaly_score_and_rank(spark, tables_dir, tiny_slices):
    train, holdout = split_orders(tables_dir)
    ranked = (
        learning.unusual_order_scores(spark, tables_dir)
        .orderBy("review_rank")
        .collect()
    )
    assert sorted(row.work_order_id for row in ranked) == sorted(train | holdout)
    assert [row.review_rank for row in ranked] == list(range(1, len(ranked) + 1))
    scores = [row.score for row in ranked]
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)


def test_per_customer_anomalies_rank_first(spark, tmp_path):
    night = BASE_TIME.replace(hour=2)
    transfer = {"department": "Crossdock", "fee_type": "Transfer"}
    rows = [
        *(ledger_row(n, str(n), quantity=2 + n % 3) for n in range(200)),
        *(
            ledger_row(n, str(n), customer="ZED300", ts=night, **transfer)
            for n in range(200, 400)
        ),
        ledger_row(401, "quantity", quantity=900),
        ledger_row(402, "fee", **transfer),
        ledger_row(403, "timing", quantity=3, ts=night),
    ]
    ranked = learning.unusual_order_scores(spark, write_tables(tmp_path, ledger=rows))
    assert_same_rows(
        ranked.filter("review_rank <= 3").select("work_order_id", "main_reason"),
        [("quantity", "quantity"), ("fee", "fee"), ("timing", "timing")],
    )


def test_themes_distinguish_billed_from_unbilled_work(spark, tmp_path):
    # Synthetic notes; the last variant in each list simulates dictated text.
    wrapping = [
        "Wrapped the load.",
        "wrapped the load",
        "the load was wrapped and then see you",
    ]
    sweeping = [
        "Swept trailer 12",
        "swept trailer 7, thanks",
        "well and then trailer swept",
    ]
    notes = [(wrapping[n % 3], "Wrap") for n in range(9)]
    notes += [(sweeping[n % 3], f"Fee {n % 4}") for n in range(12)]
    notes += [(None, f"Fee {n % 4}") for n in range(20)]
    rows = [
        ledger_row(n, f"WO-{n}", notes=text, fee_type=fee)
        for n, (text, fee) in enumerate(notes)
    ]
    themes = learning.notes_themes(spark, write_tables(tmp_path, ledger=rows))
    assert_same_rows(
        themes.select("theme", "order_count", "example_order_id", "has_fee"),
        [("wrapped the load", 9, "WO-0", True), ("swept trailer", 12, "WO-9", False)],
    )


def test_unbilled_work_paraphrases_are_grouped_and_outrank_location_remarks(
    spark, tmp_path
):
    # Synthetic notes. The location remark is more frequent than any work theme.
    work = [
        *(
            f"{verb} a {noun}"
            for verb in ("mopped", "wiped", "cleaned")
            for noun in ("spill", "leak")
        ),
        *(
            f"{verb} the {item}"
            for verb in ("ironed", "steamed")
            for item in ("shirts", "coats")
        ),
    ]
    notes = [
        f"{text} left at door {n}" if n % 9 == 0 else text
        for n, text in enumerate(work * 9)
    ]
    notes += [f"left at door {n}" for n in range(100)] + [None] * 100
    rows = [
        ledger_row(n, f"WO-{n}", notes=text, fee_type=f"Fee {n % 7}")
        for n, text in enumerate(notes)
    ]
    themes = learning.dictated_notes_themes(
        spark, write_tables(tmp_path, dictated_ledger=rows)
    )
    assert_same_rows(
        themes.select("rank", "kind", "order_count"),
        [(1, "unbilled_work", 54), (2, "unbilled_work", 36), (3, "remark", 110)],
    )


def test_themes_are_unique_and_meet_min_support(spark, tables_dir, learnable):
    themes = learning.notes_themes(spark, tables_dir).collect()
    assert len({row.theme for row in themes}) == len(themes)
    assert all(row.order_count >= max(5, row.customer_count) for row in themes)
    if learnable:
        assert {row.has_fee for row in themes} == {True, False}
