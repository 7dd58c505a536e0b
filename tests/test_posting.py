"""Test that each order is posted to the ledger exactly once across jobs and reruns."""

from pathlib import Path

import pytest

from feeledger import schemas
from feeledger.operators.selection import KeySet
from feeledger.plans import intake, sessions, storage, streams
from feeledger.sources.ledger import Ledger
from tests.builders import (
    event,
    ledger_row,
    line,
    submission,
    write_parquet,
    write_tables,
)
from tests.compare import assert_same_rows


def read_posted_rows(spark, out_dir: str):
    df = Ledger(spark, f"{out_dir}/ledger").read().filter("feed IS NOT NULL")
    return df.select("submission_id", "work_order_id", "ledger_seq")


def list_paths(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))


def test_orders_post_once_across_backfill_stream_and_checkpoint_loss(spark, tmp_path):
    carton = {"department": "Shipping", "fee_type": "Carton", "quantity": 1}
    backfill = [
        event(5, "submit"),
        event(10, "set_header", reference_number="PO-1"),
        event(20, "add_fee", **carton),
        event(30, "submit"),
    ]
    input_dir = write_tables(tmp_path / "in", form_events=backfill)
    out_dir = f"{tmp_path}/out"
    sessions.replay_sessions_to_ledger(spark, input_dir, out_dir)
    all_events = [
        *backfill,
        event(40, "add_fee", **carton),
        event(45, "undo"),
        event(50, "submit"),
    ]
    write_parquet(tmp_path / "events" / "all.parquet", schemas.FORM_EVENTS, all_events)
    for checkpoint in ("first", "replacement"):
        streams.follow_form_events(
            spark, f"{tmp_path}/events", input_dir, out_dir, f"{out_dir}/{checkpoint}"
        )
        assert_same_rows(
            read_posted_rows(spark, out_dir),
            [(30, "WO-000001", 1), (50, "WO-000002", 2)],
        )
    rejects = spark.read.parquet(f"{out_dir}/rejected_form_events").select(
        "event_seq", "status"
    )
    assert_same_rows(rejects, [(5, "missing_reference"), (45, "unknown_action")])


def test_orders_post_once_across_batch_monthly_and_streaming_jobs(spark, tmp_path):
    def write_inputs(count: int) -> str:
        tables = {
            "submissions": map(submission, range(count + 1)),
            "fee_lines": map(line, (1, 2, 3)),
        }
        return write_tables(
            tmp_path / str(count), **{name: [*rows] for name, rows in tables.items()}
        )

    out_dir = f"{tmp_path}/out"
    intake.submit_work_orders(spark, write_inputs(1), out_dir)
    intake.submit_in_batches(spark, write_inputs(2), out_dir)
    streams.stream_submissions_to_ledger(spark, write_inputs(3), out_dir, deliveries=1)
    assert_same_rows(
        read_posted_rows(spark, out_dir), [(n, f"WO-00000{n}", n) for n in (1, 2, 3)]
    )
    rejects = spark.read.parquet(f"{out_dir}/rejected_submissions").select(
        "submission_id", "status"
    )
    assert_same_rows(rejects, [(0, "no_fees")])


@pytest.mark.parametrize(
    "job", [intake.submit_work_orders, intake.submit_nested_baskets]
)
def test_corrected_order_is_posted_and_rerun_is_idempotent(spark, tmp_path, job):
    def write_inputs(first_fee_type: str) -> str:
        fees = {1: first_fee_type, 2: "Carton", 3: "Never listed"}
        return write_tables(
            tmp_path / first_fee_type,
            submissions=[submission(n) for n in fees],
            fee_lines=[line(n, fee_type=fee) for n, fee in fees.items()],
            basket_orders=[
                submission(n, shipping_fees=[{"fee_type": fee, "quantity": 1}])
                for n, fee in fees.items()
            ],
        )

    out_dir = f"{tmp_path}/out"
    corrected_dir = write_inputs("Carton")
    job(spark, write_inputs("Cartn"), out_dir)
    assert_same_rows(
        job(spark, corrected_dir, out_dir).select("reference_number"), [("PO-1",)]
    )
    paths_before = list_paths(out_dir)
    job(spark, corrected_dir, out_dir)
    assert list_paths(out_dir) == paths_before
    assert_same_rows(
        read_posted_rows(spark, out_dir), [(2, "WO-000001", 1), (1, "WO-000002", 2)]
    )


def test_conflicting_rows_for_existing_batch_id_are_rejected(spark, tmp_path):
    rows = [
        ledger_row(1, "WO-000001"),
        ledger_row(2, "WO-000002"),
        ledger_row(3, None, batch_id=2),
    ]
    out_dir = f"{tmp_path}/out"
    storage.ledger_append(
        spark, write_tables(tmp_path / "first", ledger=rows[:1]), out_dir
    )
    paths_before = list_paths(out_dir)
    updated_dir = write_tables(tmp_path / "second", ledger=rows)
    with pytest.raises(ValueError, match="holds other rows"):
        storage.ledger_append(spark, updated_dir, out_dir)
    report = storage.ledger_init(spark, updated_dir, out_dir).select(
        "batch_id", "row_count", "stored_rows"
    )
    assert_same_rows(report, [(1, 2, 1), (2, 1, 0)])
    assert list_paths(out_dir) == paths_before


def test_lookup_with_late_id_prunes_intermediate_batches(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    for batch in range(4):
        ledger.append(
            ledger.read([]), batch, {"submissions": (batch * 1000, batch * 1000 + 999)}
        )
    ids = spark.sql("SELECT explode(array(-7L, 5L, 3001L, 3002L)) AS submission_id")
    key_set = KeySet(ids, "submission_id")
    assert Ledger(spark, str(tmp_path)).batches_meeting("submissions", key_set) == [
        0,
        3,
    ]
    in_range_df = key_set.within_ranges(spark.range(-100, 4000).toDF("submission_id"))
    assert_same_rows(in_range_df, [(-7,), (5,), (3001,), (3002,)])
