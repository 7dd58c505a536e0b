"""Tests for order submission: hand-computed cases, idempotency and failure recovery."""

import pytest

from feeledger.operators.numbering import UnnumberedLedgerError
from feeledger.operators.orders import union_ledgers
from feeledger.plans import intake, intake_sql, sessions
from feeledger.sources.ledger import Ledger
from feeledger.sources.stores import get_latest_run
from tests.builders import (
    timestamp_at,
    ledger_row,
    line,
    submission,
    upload,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.failures import stopped_before_commit
from tests.odd_tables import generate_edge_case_tables

# The last row does not hold the highest ID.
EXISTING_LEDGER = [
    ledger_row(2, "WO-000041", batch_id=1),
    ledger_row(1, "WO-000050", batch_id=4),
]

BATCH = {
    "submissions": [
        submission(1, reference_number=" PO-7 ", carrier_type="LTL", notes="fragile"),
        submission(2, reference_number="\t"),
        submission(3),
        submission(
            4, reference_number="00123", notes=None, submitted_at=timestamp_at(4.9)
        ),
    ],
    "fee_lines": [
        line(1, 1, department="Crossdock", fee_type="Forklift", quantity=2),
        line(1, 2, department="Receiving", fee_type="Unload", quantity=5),
        line(1, 3, fee_type="Forklift"),
        line(1, 4, department="Receiving", fee_type="Unload", quantity=5),
        line(4, quantity=3),
        line(4, quantity=3),
    ],
    "uploads": [
        upload(0, 1, file_name="bol.pdf"),
        upload(9, 1, uploaded_at=timestamp_at(-5)),
    ],
}

LINK = "uploads/20240501_090000_bol.pdf"
EXPECTED_ROWS = [
    (
        3,
        timestamp_at(1),
        "WO-000042",
        " PO-7 ",
        "Receiving",
        "ACE100",
        "LTL",
        "Unload",
        5,
        "fragile",
        LINK,
    ),
    (
        4,
        timestamp_at(1),
        "WO-000042",
        " PO-7 ",
        "Receiving",
        "ACE100",
        "LTL",
        "Unload",
        5,
        "fragile",
        LINK,
    ),
    (
        5,
        timestamp_at(1),
        "WO-000042",
        " PO-7 ",
        "Shipping",
        "ACE100",
        "LTL",
        "Forklift",
        1,
        "fragile",
        LINK,
    ),
    (
        6,
        timestamp_at(1),
        "WO-000042",
        " PO-7 ",
        "Crossdock",
        "ACE100",
        "LTL",
        "Forklift",
        2,
        "fragile",
        LINK,
    ),
    (
        7,
        timestamp_at(4),
        "WO-000043",
        "00123",
        "Shipping",
        "ACE100",
        "SPD",
        "Carton",
        3,
        "",
        "",
    ),
]
EXPECTED_REJECTS = [(2, "missing_reference", 5), (3, "no_fees", 5)]


def read_rejects(spark, out_dir: str):
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_submissions")
    return rejected_df.select("submission_id", "status", "batch_id")


def test_batches_continue_ledger_numbering_and_are_idempotent(spark, tmp_path):
    out_dir = f"{tmp_path}/out"
    first_dir = write_tables(tmp_path / "first", ledger=EXISTING_LEDGER, **BATCH)
    second_dir = write_tables(
        tmp_path / "second",
        submissions=[submission(0), BATCH["submissions"][0]],
        fee_lines=[line(0), *BATCH["fee_lines"]],
    )
    assert_same_rows(
        intake.submit_work_orders(spark, first_dir, out_dir), EXPECTED_ROWS
    )
    appended_df = intake.submit_work_orders(spark, second_dir, out_dir)
    assert_same_rows(
        appended_df.select("ledger_seq", "work_order_id"), [(8, "WO-000044")]
    )
    assert_same_rows(
        intake.submit_work_orders(spark, first_dir, out_dir), EXPECTED_ROWS
    )

    stored_df = (
        Ledger(spark, f"{out_dir}/ledger").scan().select("ledger_seq", "batch_id")
    )
    assert_same_rows(
        stored_df, [(1, 4), (2, 1), (3, 5), (4, 5), (5, 5), (6, 5), (7, 5), (8, 6)]
    )
    assert_same_rows(read_rejects(spark, out_dir), EXPECTED_REJECTS)


@pytest.mark.slow
@pytest.mark.parametrize(
    "folder",
    ["ledger/batch_id=4", "ledger/batch_id=5", "rejected_submissions/batch_id=5"],
)
def test_rerun_recovers_from_failure_before_commit(spark, tmp_path, folder):
    input_dir = write_tables(tmp_path / "in", ledger=EXISTING_LEDGER, **BATCH)
    out_dir = f"{tmp_path}/out"
    with stopped_before_commit(folder):
        intake.submit_work_orders(spark, input_dir, out_dir)
    assert_same_rows(
        intake.submit_work_orders(spark, input_dir, out_dir), EXPECTED_ROWS
    )
    assert Ledger(spark, f"{out_dir}/ledger").scan().count() == len(
        EXISTING_LEDGER
    ) + len(EXPECTED_ROWS)
    assert_same_rows(read_rejects(spark, out_dir), EXPECTED_REJECTS)


@pytest.mark.parametrize(
    "job", [intake.submit_work_orders, sessions.replay_sessions_to_ledger]
)
@pytest.mark.parametrize("last_id", [None, "WO-1.5"])
def test_unparseable_last_id_raises_before_writing(spark, tmp_path, job, last_id):
    input_dir = write_tables(
        tmp_path / "in", ledger=[*EXISTING_LEDGER, ledger_row(3, last_id)], **BATCH
    )
    with pytest.raises(UnnumberedLedgerError):
        job(spark, input_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_numbering_continues_across_empty_batches(spark, tmp_path):
    for submission_id, fee_lines in enumerate([[], [line(1)], [], [line(3)]]):
        input_dir = write_tables(
            tmp_path / str(submission_id),
            ledger=EXISTING_LEDGER,
            submissions=[submission(submission_id)],
            fee_lines=fee_lines,
        )
        appended_df = intake.submit_work_orders(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(
        appended_df.select("ledger_seq", "work_order_id"), [(4, "WO-000043")]
    )


def test_validation_reports_only_first_failed_check(spark, tmp_path):
    invalid_lines = [{"quantity": 0}, {"fee_type": "Unload"}]
    cases = {
        "missing_reference": ({"reference_number": None, "customer": None}, []),
        "no_fees": ({"customer": None}, []),
        "unknown_customer": (
            {"customer": "ace100", "carrier_type": None},
            invalid_lines,
        ),
        "bad_carrier": ({"carrier_type": "spd"}, invalid_lines),
        "fee_not_allowed": ({}, invalid_lines),
        "bad_quantity": ({}, [{}, {"quantity": None}]),
        "ok": ({"reference_number": "NA"}, [{}, {}]),
    }
    input_dir = write_tables(
        tmp_path / "in",
        submissions=[
            submission(n, **header) for n, (header, _) in enumerate(cases.values())
        ],
        fee_lines=[
            line(n, add_seq, **fee)
            for n, (_, fees) in enumerate(cases.values())
            for add_seq, fee in enumerate(fees)
        ],
    )
    statuses_df = intake.validate_submissions(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(
        statuses_df.select("submission_id", "status"), list(enumerate(cases))
    )
    rejected_path = (
        f"{get_latest_run(spark, f'{tmp_path}/out/verdicts')}/outcome=rejected"
    )
    assert spark.read.parquet(rejected_path).count() == len(cases) - 1


def test_monthly_batches_resume_after_failure(spark, odd_dir, tmp_path):
    with stopped_before_commit("ledger/batch_id=202403"):
        intake.submit_in_batches(spark, odd_dir, str(tmp_path))
    resumed_df = intake.submit_in_batches(spark, odd_dir, str(tmp_path))
    assert_matches_sql(resumed_df, intake_sql.MONTHLY_BATCH_ORDERS, odd_dir)


def test_new_submission_in_closed_month_raises(spark, tmp_path):
    out_dir = f"{tmp_path}/out"
    intake.submit_in_batches(spark, write_tables(tmp_path / "first", **BATCH), out_dir)
    updated_batch = BATCH | {"submissions": [*BATCH["submissions"], submission(5)]}
    with pytest.raises(ValueError, match="closed through batch 202405"):
        intake.submit_in_batches(
            spark, write_tables(tmp_path / "second", **updated_batch), out_dir
        )


def test_every_nested_order_is_either_posted_or_rejected(spark, odd_dir, tmp_path):
    intake.submit_nested_baskets(spark, odd_dir, str(tmp_path))
    posted_df = (
        spark.read.parquet(f"{tmp_path}/ledger").select("submission_id").distinct()
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_basket_orders").select(
        "submission_id"
    )
    submitted_ids = {
        (order["submission_id"],)
        for order in generate_edge_case_tables(seed=1)["basket_orders"]
    }
    assert_same_rows(posted_df.union(rejected_df), list(submitted_ids))


def test_union_ledgers_aligns_different_schemas_by_column_name(spark):
    old_df = spark.sql("SELECT 123L AS reference_number, 'A' AS dock, 1 AS quantity")
    new_df = spark.sql("SELECT 2L AS quantity, '007' AS reference_number")
    assert_same_rows(union_ledgers(old_df, new_df), [("123", "A", 1), ("007", None, 2)])
